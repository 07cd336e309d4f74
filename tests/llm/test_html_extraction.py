"""Tests for main-text extraction on synthetic sites, with brute-force checks of its helpers."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import prose, with_clashing_columns
from tests.support import assert_same_rows, values
from wardlight.llm import html_extraction
from wardlight.llm.arrays import span_hashes
from wardlight.llm.html_blocks import read_page, visible_blocks
from wardlight.llm.html_extraction import RepetitionThresholds, extract_main_text
from wardlight.llm.packing import pack_pages, pack_sorted, unpack_pages, unpack_sorted
from wardlight.llm.suffix_array import find_shared_substrings, build_suffix_array

TOKEN_STREAMS = st.lists(st.integers(0, 2), max_size=30)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(TOKEN_STREAMS)
def test_suffix_array_sorts_all_suffixes(tokens):
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert build_suffix_array(np.array(tokens, np.int32)).tolist() == expected


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(TOKEN_STREAMS, max_size=5), st.integers(1, 5), st.integers(1, 3))
def test_shared_substrings_count_distinct_pages(pages, length, min_pages):
    pages_by_substring = defaultdict(set)
    for page_id, page in enumerate(pages):
        for start in range(len(page) - length + 1):
            pages_by_substring[tuple(page[start : start + length])].add(page_id)
    tokens = [token for page in pages for token in page]
    page_ids = np.repeat(np.arange(len(pages)), np.array(list(map(len, pages)), int))
    actual = zip(
        *find_shared_substrings(np.array(tokens, np.int32), page_ids, length, min_pages)
    )
    assert sorted(
        (tuple(tokens[pos : pos + length]), count) for pos, count in actual
    ) == sorted(
        (substr, len(ids))
        for substr, ids in pages_by_substring.items()
        if len(ids) >= min_pages
    )


@pytest.mark.parametrize(
    ("page", "content"),
    [
        (
            "<P>a <b>b</b>c\n d&nbsp;&amp;&#233;&lt;p&gt;<p>e<br>f<br> <br>g",
            ["a bc d &é<p>", "e f", "g"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a < b',
            ["a < b"],
        ),
        (
            '<p title="a > b">a</div></span><p hidden>b<p style="display: none">c<p>d',
            ["a", "d"],
        ),
        (
            "<nav><li>a<li>b</nav><aside>c</aside><form><p>d</form><footer>e</footer>f",
            ["f"],
        ),
        (
            '<div class="cookieBar">a</div><ol id="comments"><li>b</ol><div role=banner>c</div>',
            [],
        ),
        (
            '<div class="lead has-sidebar"><p>a <span class="ad">b</span> c</div>',
            ["a c"],
        ),
        (
            '<pre>a <span class="comment">b</span></pre><h2 id="related-work">c</h2>',
            ["a b", "c"],
        ),
        ('<form><div class="sidebar-layout"><main><p>a</main></div></form>', ["a"]),
        (
            "<header>a</header><article><header><h1>b</h1><p>c</header><p>d</article>",
            ["b", "d"],
        ),
        (
            "<p>a<section><h3>2 comments</h3><div>b</div><div>c</div></section><p>d",
            ["a", "d"],
        ),
        ("<div><p>a<h2>Comments</h2><p>b</div>", ["a", "Comments", "b"]),
        (
            "<article><h1>a</h1>bcd<article>e</article></article><article>f</article>",
            ["a", "bcd"],
        ),
        ("<article><h1>a</h1><article>bcd</article></article>", ["a", "bcd"]),
        ("a<script>never closed", ["a"]),
        ("a&#" + "9" * 5000 + ";<b c='", ["a�"]),
    ],
)
def test_visible_blocks_parses_text_and_flags_boilerplate_markup(page, content):
    assert [block.text for block in visible_blocks(page) if not block.chrome] == content


def test_deeply_nested_and_malformed_html_is_fully_parsed():
    for fragment in ("<div>", "<b><p>", "</i>", "<a href='", "<!-", "<"):
        assert visible_blocks(fragment * 20_000 + "'><p>end")[-1].text == "end"


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1), min_size=1).map(sorted))
def test_pack_sorted_round_trips(numbers):
    assert unpack_sorted(pack_sorted(np.array(numbers, np.uint64))).tolist() == numbers


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(b"\0a\xff"), min_size=1, max_size=40).map(bytes))
def test_span_hashes_are_equal_iff_bytes_are_equal(data):
    starts, ends = np.triu_indices(len(data) + 1, 1)
    spans = [data[start:end] for start, end in zip(starts, ends)]
    hashes = span_hashes(np.frombuffer(data, np.uint8), starts, ends - starts).tolist()
    assert len(set(spans)) == len(set(hashes)) == len(set(zip(spans, hashes)))


def test_pack_pages_round_trips():
    texts = [
        "",
        "<nav><a href=/>a\tb&#10;\0</a></nav><main><h1>🙂</h1><pre>c\n\td",
        "True",
        "",
    ]
    pages = list(map(read_page, texts))
    layouts, sizes, blocks = unpack_pages(pa.chunked_array([pack_pages(pages)]))
    assert list(zip(layouts, sizes)) == [
        (page.layout, len(page.blocks)) for page in pages
    ]
    assert blocks.to_pylist() == [
        block._asdict() for page in pages for block in page.blocks
    ]


def make_article(seed):
    return [prose(10 * seed + i, 30) for i in range(3)]


def make_non_semantic_page(blocks, page_id=0, site=1):
    """Build a page with no semantic markup and boilerplate that varies slightly per page."""
    paragraphs = "".join(f"<p>{block}</p>" for block in blocks)
    return (
        f"<div>{prose(-site, 12)}</div><div>{paragraphs}</div>"
        f"<div><p>{prose(-site - 50, 200)}</div>"
        f"<div>{prose(-site - 90, 10)} day {page_id} {prose(-site - 70, 10)}</div>"
    )


def run_extraction(spark, rows, **options):
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    return extract_main_text(with_clashing_columns(pages), **options)


def test_repetition_filter_removes_boilerplate_but_keeps_quotes_and_duplicate_articles(
    spark,
):
    quote, notice = prose(7001, 40), prose(7002, 12)
    articles = [make_article(seed) for seed in range(100, 112)]
    articles[1].insert(1, quote)
    articles[2].insert(1, quote)
    articles[11] = articles[10]
    rows = [
        (
            i,
            f"https://Me@One.example:80/{i}",
            make_non_semantic_page([*blocks, notice], i),
        )
        for i, blocks in enumerate(articles)
    ]
    rows[0] = (0, "one.example?page=0", rows[0][2])
    # Repetition is counted per host, so a single-page host keeps the same boilerplate.
    rows.append((20, "https://two.example/", make_non_semantic_page(make_article(200))))
    actual = {row.page_id: row for row in run_extraction(spark, rows).collect()}
    for page_id, blocks in enumerate(articles):
        assert actual[page_id].text == "\n\n".join(blocks)
        assert (
            actual[page_id].repeated_chars > 1000 and actual[page_id].marked_chars == 0
        )
    assert prose(-1, 12) in actual[20].text and actual[20].repeated_chars == 0


def test_repetition_is_counted_across_all_shards_of_a_host(spark):
    def make_page(page_id):
        # Each notice appears on only two pages, which are usually in different shards.
        notice = f"<div>{prose(5000 + page_id // 2, 15)}</div>"
        return notice + make_non_semantic_page(make_article(100 + page_id), page_id)

    rows = [(i, f"http://one.example/{i}", make_page(i)) for i in range(40)]
    sharded_df = run_extraction(spark, rows, shard_pages=5)
    assert_same_rows(
        sharded_df.select("page_id", "text").collect(),
        [(i, "\n\n".join(make_article(100 + i))) for i in range(40)],
    )
    below_threshold = run_extraction(
        spark, rows, rule=RepetitionThresholds(pages=3), shard_pages=5
    ).collect()
    assert all(
        row.text.startswith(prose(5000 + row.page_id // 2, 15))
        for row in below_threshold
    )


@pytest.mark.parametrize("shard_pages", [40, 1000])
def test_removes_notice_on_two_pages_regardless_of_host_size(spark, shard_pages):
    def make_page(page_id):
        notice = (
            f"<div>{prose(50_000 + page_id // 2, 15)}</div>" if page_id < 20 else ""
        )
        return notice + make_non_semantic_page(make_article(100 + page_id), page_id)

    rows = [(i, f"http://one.example/{i}", make_page(i)) for i in range(600)]
    actual = run_extraction(spark, rows, shard_pages=shard_pages).collect()
    num_correct = sum(
        row.text == "\n\n".join(make_article(100 + row.page_id)) for row in actual
    )
    assert (num_correct, len(actual)) == (600, 600)


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_sharded_host_shuffles_fewer_bytes_than_input_html(spark):
    texts = [prose(seed, 2000) for seed in range(100)]
    rows = [
        (page_id, "http://one.example/", f"<p>{text}")
        for page_id, text in enumerate(texts)
    ]
    bytes_before = get_shuffle_write_bytes(spark)
    actual = (
        run_extraction(spark, rows, shard_pages=20).select("page_id", "text").collect()
    )
    assert dict(actual) == dict(enumerate(texts))
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < sum(map(len, texts))


def test_prefix_collisions_do_not_remove_content(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "PREFIXES_PER_BYTE", 0)
    rows = [
        (n, "http://one.example/", make_non_semantic_page(make_article(100 + n), n))
        for n in range(30)
    ]
    actual = (
        run_extraction(spark, rows, shard_pages=2).select("page_id", "text").collect()
    )
    assert dict(actual) == {n: "\n\n".join(make_article(100 + n)) for n in range(30)}


def test_removes_article_notice_repeated_per_layout_or_folder_but_keeps_quotes(spark):
    notice, quote = prose(7003, 20), prose(7004, 20)
    # On each host, the first 10 of 20 pages differ from the rest in one of (class, sibling, folder).
    sections = [
        ("sport", "", "news"),
        ("", "<aside>Scores</aside>", "news"),
        ("", "", "sport"),
    ]
    rows, expected = [], {}
    for site, section in enumerate(sections):
        for i in range(20):
            css_class, sibling, folder = section if i < 10 else ("", "", "news")
            num_quoting_pages = 8 if folder == "sport" else 6
            blocks = make_article(100 + i) + [quote] * (i % 10 < num_quoting_pages)
            body = "".join(f"<p>{block}</p>" for block in blocks + [notice] * (i < 10))
            page = f"{sibling}<article class='post-{i} {css_class}'><h1>{i}</h1>{body}"
            expected[len(rows)] = "\n\n".join([str(i), *blocks])
            rows.append((len(rows), f"http://site{site}.example/{folder}/{i}", page))
    actual = run_extraction(spark, rows, shard_pages=4).collect()
    assert (sum(row.text == expected[row.page_id] for row in actual), len(actual)) == (
        60,
        60,
    )


def test_removes_unmarked_comments_and_preserves_fragmented_article(spark):
    first, second, third = make_article(1)
    layouts = [
        "<div><h1>Title</h1><p>{0}<p>{1}<div>{2}</div></div>{comments}",
        "<div><div><h1>Title</h1></div><div><p>{0}<p>{1}</div><p>{2}</div>{comments}",
        "<div><section><h1>Title</h1><p>{0}<p>{1}</section><section>{2}</section></div>{comments}",
        "<table><tr><td>{comments}<td><h1>Title</h1>{0}<br><br>{1}<br><br>{2}</table>",
        "<div><h1>Title</h1><p>{0}</div><div>{1}</div><div>{2}</div>",
    ]
    comments = "".join(f"<div><p>{prose(seed, 15)}</div>" for seed in range(900, 903))
    rows = [
        (i, f"site{i}.example", layout.format(first, second, third, comments=comments))
        for i, layout in enumerate(layouts)
    ]
    expected = "\n\n".join(["Title", first, second, third])
    assert values(run_extraction(spark, rows), "text") == [(expected,)] * len(layouts)


def test_handles_edge_case_rows_and_single_page_with_semantic_markup(spark):
    long_text = prose(1, 60_000)
    semantic_page = (
        "<div><a href=/>Home</a></div><article><h1>Title 🙂</h1><p>Body</p>"
        "<div class='share'>Share</div></article><div>Unmarked aside</div><footer>End</footer>"
    )
    cases = [
        (1, "http://a.example/", semantic_page, "Title 🙂\n\nBody"),
        (2, None, None, ""),
        (3, "", "", ""),
        (None, "not a url", "plain text", "plain text"),
        (5, "http://b.example/", f"<p>{long_text}", long_text),
        *[
            (
                6,
                "http://c.example/",
                f"<h1>Twice</h1><div>{prose(2)}</div>",
                f"Twice\n\n{prose(2)}",
            )
        ]
        * 2,
    ]
    result_df = run_extraction(spark, [case[:3] for case in cases])
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_same_rows(
        result_df.select("page_id", "url", "text", "n_chars").collect(), expected
    )
    assert values(run_extraction(spark, [])) == []
