"""Extract the main text of web pages by removing boilerplate repeated across a host's pages.

The token streams of a host's pages are concatenated, and a suffix array finds the long substrings
shared by distinct pages. Blocks covered by these substrings are boilerplate; unique text is kept.

A large host is partitioned into shards, each with its own suffix array, but the page counts remain
exact for the whole host. A substring that is unique in one shard may also occur in another, so
shards first exchange a short prefix of every substring's hash. This prefilter drops most substrings
with no false negatives, and shards emit partial counts for the rest under their full hashes. The
counts are hash-partitioned into as many groups as there are shards and summed, and each shard
receives the totals for its own repeated substrings. No group is therefore larger than a few shards,
regardless of the host's size.

Repetition alone is not sufficient: a host may have a single page, comments never repeat, and
articles quote each other. Markup is used as a second signal; see `extract_main_text`.
"""

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardlight.llm.arrays import (
    GOLDEN_RATIO_64,
    find_sorted,
    run_start_mask,
    span_hashes,
    window_hashes,
)
from wardlight.llm.batches import unpack_binary_array, map_texts, decode_utf8
from wardlight.llm.html_blocks import Block, read_page
from wardlight.llm.packing import pack_pages, pack_sorted, unpack_pages, unpack_sorted
from wardlight.llm.suffix_array import count_distinct_pages, find_shared_substrings
from wardlight.operators.skew import prepare_lookup

# Target shard size in pages and in HTML bytes; whichever requires more shards applies.
SHARD_PAGES = 512
SHARD_BYTES = 8 << 20
# Possible hash prefixes per byte of a host's HTML (sized to keep collisions rare), and the number
# of shards' worth of prefixes compared in one group. Neither setting affects the results.
PREFIXES_PER_BYTE = 4
_SHARDS_PER_GROUP = 4

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
)
_SECTION_PATTERN = re.compile(_HOST_PATTERN + r"[^/?#]*(?P<folder>/[^/?#]*/|)")
_RESULT_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())]
    + [(name, pa.int64()) for name in ("n_chars", "repeated_chars", "marked_chars")]
)
# Page counts exchanged between a host's shards. List columns avoid one Spark row per key.
_COUNTS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("host", "sender", "shard")]
    + [(name, pa.list_(pa.int64())) for name in ("keys", "pages")]
)
_PREFIXES_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("host", "sender", "shard")]
    + [("prefixes", pa.binary())]
)


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds for classifying repeated text as boilerplate.

    A substring is `tokens` long, counting words and block boundaries. It is repeated if it occurs
    on at least `pages` pages of a host, regardless of the host's size. Inside the article it must
    also be part of a template: on at least `template_pages` pages and `template_share` of a page
    group. Each page belongs to three groups: its host, the host's pages with the same layout, and
    those in the same top-level folder. A folder may simply collect articles on one topic, so in
    that group the substring must occur on every page.
    """

    tokens: int = 8
    pages: int = 2
    template_pages: int = 5
    template_share: float = 0.75


class _TokenStream:
    """The concatenated tokens of a shard's pages, with tag markers around each block's words."""

    def __init__(self, pages: pa.Table, length: int) -> None:
        self.layouts, self.blocks_per_page, self.blocks = unpack_pages(pages["parsed"])
        self.length = length
        tags = self.blocks.field("tag")
        texts = self.blocks.field("text")
        tagged_texts = pc.binary_join_element_wise(
            "\n", tags, " ", texts, " \t", tags, " ", ""
        )
        data, offsets = unpack_binary_array(tagged_texts)
        ends = np.flatnonzero(data == ord(" "))
        lengths = np.diff(ends, prepend=-1) - 1
        # Use word hashes as token IDs so they match across shards without a shared vocabulary.
        self.tokens = span_hashes(data, ends - lengths, lengths)
        self.block_sizes = np.diff(np.searchsorted(ends, offsets))
        page_of_block = np.repeat(np.arange(len(pages)), self.blocks_per_page)
        self.page = np.repeat(page_of_block, self.block_sizes)
        self.hashes = window_hashes(self.tokens, length).view(np.int64)

    def occurrences(self, sorted_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and `sorted_hashes` index of each occurrence contained in one page."""
        starts = np.flatnonzero(pc.is_in(self.hashes, pa.array(sorted_hashes)))
        starts = starts[self.page[starts] == self.page[starts + self.length - 1]]
        return starts, find_sorted(sorted_hashes, self.hashes[starts])[1]

    def in_content(self, starts: np.ndarray) -> np.ndarray:
        """Filter `starts` to occurrences that are not entirely within page chrome."""
        is_chrome = self.blocks.field("chrome").to_numpy(zero_copy_only=False)
        content_cumsum = np.append(
            0, np.cumsum(np.repeat(~is_chrome, self.block_sizes))
        )
        return starts[content_cumsum[starts + self.length] > content_cumsum[starts]]

    def support(self, starts: np.ndarray, pages: np.ndarray) -> np.ndarray:
        """Return, per block, the highest page count reached by over half of its tokens, or 1."""
        token_support = np.ones(len(self.tokens), np.int64)
        for offset in range(self.length):
            token_support[starts + offset] = np.maximum(
                token_support[starts + offset], pages
            )
        covered = np.flatnonzero(token_support > 1)
        block_idx = np.searchsorted(np.cumsum(self.block_sizes), covered, "right")
        sorted_support = token_support[covered][
            np.lexsort((-token_support[covered], block_idx))
        ]
        counts = np.bincount(block_idx, minlength=len(self.block_sizes))
        is_repeated = 2 * counts > self.block_sizes
        support = np.ones(len(counts), np.int64)
        support[is_repeated] = sorted_support[
            (np.cumsum(counts) - counts + self.block_sizes // 2)[is_repeated]
        ]
        return support


def _get_page_group_keys(shard: pa.Table, layouts: np.ndarray) -> np.ndarray:
    """Return each page's group keys, with one row each for host, layout and top-level folder."""
    urls = decode_utf8(shard["url"].combine_chunks().cast(pa.binary()).fill_null(b""))
    folders = [
        zlib.crc32(_SECTION_PATTERN.match(url)["folder"].encode()) for url in urls
    ]
    group_ids = np.array([np.zeros_like(layouts), layouts, folders], np.uint64)
    group_types = np.arange(1, len(group_ids) + 1, dtype=np.uint64)[:, None]
    return ((group_types << 32 | group_ids) * GOLDEN_RATIO_64).view(np.int64)


def _find_article_blocks(
    blocks: list[Block], support: list[int]
) -> tuple[set[int], set[int]]:
    """Return the indices of the core article blocks and of all candidate article blocks.

    Text is down-weighted by the number of pages it occurs on. Semantic markup is trusted if it
    contains a headline or at least a fifth of the total score. Otherwise the article is the
    highest-scoring container, and candidates extend to the lowest common ancestor of that container
    and the headline.
    """
    content = [i for i, block in enumerate(blocks) if not block.chrome]
    scores = {
        i: 0 if blocks[i].linked else len(blocks[i].text) / support[i] for i in content
    }
    for region in (
        {i for i in content if blocks[i].in_article},
        {i for i in content if blocks[i].in_main},
    ):
        has_headline = any(blocks[i].tag == "h1" for i in region)
        if has_headline or (
            region and 5 * sum(map(scores.get, region)) >= sum(scores.values())
        ):
            return region, region
    container_scores: Counter[int] = Counter()
    for i in content:
        container_scores[blocks[i].container] += scores[i]
    best_container = max(+container_scores, key=container_scores.get, default=None)
    best_blocks = [
        i for i in content if blocks[i].container == best_container and scores[i]
    ]
    core = {
        i for i in content if best_blocks and best_blocks[0] <= i <= best_blocks[-1]
    }
    # A headline plus a single lead paragraph is not a whole article, even if the rest is short.
    body_nearness = [blocks[i].nearness for i in best_blocks if blocks[i].tag != "h1"]
    min_nearness = min(body_nearness) if len(body_nearness) > 1 else 0
    return core, core | {
        i for i in content if scores[i] and blocks[i].nearness >= min_nearness
    }


def _count_article_duplicates(
    blocks: list[Block], article: set[int], support: list[int]
) -> int:
    """Count the pages containing most of the article; these are duplicates, not distinct pages."""
    n_copies = 1
    remaining_chars = sum(len(blocks[i].text) for i in article) / 4
    for i in sorted(article, key=support.__getitem__):
        if remaining_chars > 0:
            n_copies = support[i]
            remaining_chars = remaining_chars - len(blocks[i].text)
    return n_copies


def _extract_page_text(
    blocks: list[Block], support: list[int], page_groups: list[tuple[list[int], float]]
) -> tuple[str, int, int, int]:
    """Return a page's text, its length, and the character counts removed by repetition and markup.

    Each entry in `page_groups` holds the blocks' support in that group and its template threshold.
    """
    article, candidates = _find_article_blocks(blocks, support)
    n_copies = _count_article_duplicates(blocks, article, support)
    template_blocks = set()
    for group_support, threshold in page_groups:
        min_support = max(
            threshold, _count_article_duplicates(blocks, article, group_support) + 1
        )
        template_blocks.update(i for i in article if group_support[i] >= min_support)
    paragraphs = []
    repeated_chars = 0
    marked_chars = 0
    for i, block in enumerate(blocks):
        if support[i] > n_copies and (i not in article or i in template_blocks):
            repeated_chars += len(block.text)
        elif i not in candidates:
            marked_chars += len(block.text)
        else:
            paragraphs.append(block.text)
    text = "\n\n".join(paragraphs)
    return text, len(text), repeated_chars, marked_chars


def _hash_prefixes(shard: pa.Table, hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.uint64) >> (64 - shard["bits"][0].as_py())


def _partition_prefixes(group: pa.Table, parts: dict[int, np.ndarray]) -> pa.Table:
    """Pack the sorted prefixes into one row per destination, skipping empty partitions."""
    packed = {dest: pack_sorted(part) for dest, part in parts.items() if len(part)}
    source_cols = (pa.repeat(group[name][0], len(packed)) for name in ("host", "shard"))
    return pa.table(
        [*source_cols, list(packed), list(packed.values())], schema=_PREFIXES_SCHEMA
    )


def _find_shared_prefixes(offers: pa.Table) -> pa.Table:
    """Return, for each shard, the prefixes it shares with at least one other shard."""
    parts = list(map(unpack_sorted, offers["prefixes"].to_pylist()))
    prefixes = np.concatenate(parts)
    sorted_prefixes = np.sort(prefixes)
    is_shared = pc.is_in(
        prefixes, pa.array(sorted_prefixes[~run_start_mask(sorted_prefixes)])
    )
    masks = np.split(
        is_shared.to_numpy(zero_copy_only=False), np.cumsum(list(map(len, parts)))
    )
    shared_parts = (part[mask] for part, mask in zip(parts, masks))
    return _partition_prefixes(
        offers, dict(zip(offers["sender"].to_pylist(), shared_parts))
    )


def _route_counts(
    group: pa.Table, dest: np.ndarray, keys: np.ndarray, pages: np.ndarray
) -> pa.Table:
    """Pack a group's counts into one row per destination shard in `dest`."""
    # Sort by count within each destination to improve compression.
    order = np.lexsort((pages, dest))
    run_starts = np.flatnonzero(run_start_mask(dest[order]))
    offsets = pa.array(np.append(run_starts, len(order)), pa.int32())
    source_cols = (
        pa.repeat(group[name][0], len(run_starts)) for name in ("host", "shard")
    )
    list_cols = (
        pa.ListArray.from_arrays(offsets, values[order]) for values in (keys, pages)
    )
    return pa.table(
        [*source_cols, dest[order[run_starts]], *list_cols], schema=_COUNTS_SCHEMA
    )


def _partition_counts_by_key(
    shard: pa.Table, keys: np.ndarray, pages: np.ndarray
) -> pa.Table:
    """Hash-partition a shard's counts so that all counts for a key reach the same group."""
    return _route_counts(shard, (keys >> 32) % shard["shards"][0].as_py(), keys, pages)


def _unpack_counts(counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        pc.list_flatten(counts["keys"]).to_numpy(),
        pc.list_flatten(counts["pages"]).to_numpy(),
    )


def _unpack_sorted_totals(totals: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys a shard received and their host-wide page counts, sorted by key."""
    keys, page_counts = _unpack_counts(totals)
    order = np.argsort(keys)
    return keys[order], page_counts[order]


def _lookup_page_counts(
    query_keys: np.ndarray, keys: np.ndarray, pages: np.ndarray
) -> np.ndarray:
    """Return the page count for each query key, or 0 if it is missing from the sorted `keys`."""
    counts, (query_idx, key_idx) = np.zeros(len(query_keys), np.int64), find_sorted(
        keys, query_keys
    )
    counts[query_idx] = pages[key_idx]
    return counts


def _aggregate_host_counts(partial_counts: DataFrame, min_pages: int) -> DataFrame:
    """Sum counts by key and route totals of at least `min_pages` to each contributing shard."""

    def sum_by_key(counts: pa.Table) -> pa.Table:
        keys, page_counts = _unpack_counts(counts)
        sizes = pc.list_value_length(counts["keys"]).to_numpy()
        senders = np.repeat(counts["sender"].to_numpy(), sizes)
        key_idx = np.unique(keys, return_inverse=True)[1]
        totals = np.bincount(key_idx, page_counts).astype(np.int64)[key_idx]
        is_frequent = totals >= min_pages
        return _route_counts(
            counts, senders[is_frequent], keys[is_frequent], totals[is_frequent]
        )

    totals = partial_counts.groupBy("host", "shard").applyInArrow(
        sum_by_key, partial_counts.schema
    )
    # Repartition here so that all downstream steps reuse a single shuffle of the totals.
    return totals.repartition("host", "shard")


def extract_main_text(
    pages: DataFrame,
    rule: RepetitionThresholds = RepetitionThresholds(),
    shard_pages: int = SHARD_PAGES,
) -> DataFrame:
    """Return page_id, url, text, n_chars and removal counts for each (page_id, url, html) row.

    Blocks mostly covered by repeated substrings (see `RepetitionThresholds`) are dropped and counted
    in `repeated_chars`. Remaining blocks that markup places outside the article are dropped and
    counted in `marked_chars`. The rest are joined by blank lines, in page order. Pages are parsed
    and shuffled once, and `shard_pages` does not affect the results.

    Null or empty HTML yields empty text. Pages without a host are grouped as one host. Duplicate
    rows and copies of a page each keep their article. Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1))
    pages = pages.select(
        F.col("page_id").cast("long"), "url", "html", F.xxhash64(host).alias("host")
    )
    html_bytes = F.sum(F.octet_length("html"))
    n_shards = F.greatest(F.count("*") / shard_pages, html_bytes / SHARD_BYTES)
    bits = F.log2(F.greatest(html_bytes * PREFIXES_PER_BYTE, F.lit(2)))
    hosts = pages.groupBy("host").agg(
        F.ceil(n_shards).alias("shards"), F.ceil(bits).alias("bits")
    )
    large_hosts = prepare_lookup(hosts.where("shards > 1"), "large-hosts")
    # Include the input partition ID so that even identical rows can be spread across shards.
    salt = F.xxhash64("page_id", "url", "html", F.spark_partition_id())
    parsed = map_texts(
        F.col("html"),
        lambda texts: pack_pages(map(read_page, decode_utf8(texts))),
        "BINARY",
    )
    shards = (
        pages.withColumn("lot", salt)
        .join(large_hosts, "host", "left")
        .withColumn("shards", F.coalesce("shards", F.lit(1)))
        .withColumn("shard", F.pmod("lot", "shards"))
        .select(
            "host", "shard", "shards", "bits", "page_id", "url", parsed.alias("parsed")
        )
        .groupBy("host", "shard")
    )
    min_shares = np.array([rule.template_share, rule.template_share, 1])

    def emit_prefixes(shard: pa.Table) -> pa.Table:
        if shard["shards"][0].as_py() == 1:
            return _PREFIXES_SCHEMA.empty_table()
        sorted_prefixes = np.sort(
            _hash_prefixes(shard, _TokenStream(shard, rule.tokens).hashes)
        )
        unique_prefixes = sorted_prefixes[run_start_mask(sorted_prefixes)]
        n_groups = -(-shard["shards"][0].as_py() // _SHARDS_PER_GROUP)
        bounds = np.arange(1, n_groups, dtype=np.uint64) * (
            2 ** shard["bits"][0].as_py() // n_groups
        )
        parts = np.split(unique_prefixes, np.searchsorted(unique_prefixes, bounds))
        return _partition_prefixes(shard, dict(enumerate(parts)))

    def count_substrings(shard: pa.Table, shared_prefixes: pa.Table) -> pa.Table:
        stream = _TokenStream(shard, rule.tokens)
        min_pages = rule.pages if shard["shards"][0].as_py() == 1 else 1
        starts, counts = find_shared_substrings(
            stream.tokens, stream.page, rule.tokens, min_pages
        )
        keys = stream.hashes[starts]
        emit_mask = counts >= rule.pages
        if len(shared_prefixes):
            shared = np.concatenate(
                list(map(unpack_sorted, shared_prefixes["prefixes"].to_pylist()))
            )
            emit_mask[
                np.flatnonzero(pc.is_in(_hash_prefixes(shard, keys), pa.array(shared)))
            ] = True
        return _partition_counts_by_key(shard, keys[emit_mask], counts[emit_mask])

    def count_by_page_group(shard: pa.Table, totals: pa.Table) -> pa.Table:
        stream, (keys, counts) = _TokenStream(
            shard, rule.tokens
        ), _unpack_sorted_totals(totals)
        # A substring's host-wide page count is an upper bound on its count in any page group.
        starts = stream.in_content(
            stream.occurrences(keys[counts >= rule.template_pages])[0]
        )
        group_keys = _get_page_group_keys(shard, stream.layouts)
        page_idx = stream.page[starts]
        # Emit the bare group key for every page, so that its total is the group's size.
        all_keys = np.hstack(
            [group_keys, group_keys[:, page_idx] ^ stream.hashes[starts]]
        )
        key_pages = np.tile(np.append(np.arange(len(shard)), page_idx), len(group_keys))
        # Prune substrings whose host-wide count is too low even for the group's size in this shard.
        _, group_idx, sizes = np.unique(
            group_keys.ravel(), return_inverse=True, return_counts=True
        )
        min_pages = min_shares[:, None] * sizes[group_idx].reshape(group_keys.shape)
        is_frequent = (
            _lookup_page_counts(stream.hashes[starts], keys, counts)
            >= min_pages[:, page_idx]
        )
        emit_mask = np.hstack([np.ones(group_keys.shape, bool), is_frequent]).ravel()
        unique_keys, key_idx = np.unique(
            all_keys.ravel()[emit_mask], return_inverse=True
        )
        return _partition_counts_by_key(
            shard,
            unique_keys,
            count_distinct_pages(key_idx, key_pages[emit_mask], len(unique_keys)),
        )

    def remove_boilerplate(shard: pa.Table, totals: pa.Table) -> pa.Table:
        stream, (keys, counts) = _TokenStream(
            shard, rule.tokens
        ), _unpack_sorted_totals(totals)
        starts, key_idx = stream.occurrences(keys)
        support = stream.support(starts, counts[key_idx]).tolist()
        starts = stream.in_content(starts[counts[key_idx] >= rule.template_pages])
        groups = []
        for group_keys, min_share in zip(
            _get_page_group_keys(shard, stream.layouts), min_shares
        ):
            page_counts = _lookup_page_counts(
                group_keys[stream.page[starts]] ^ stream.hashes[starts], keys, counts
            )
            thresholds = np.maximum(
                rule.template_pages,
                min_share * _lookup_page_counts(group_keys, keys, counts),
            )
            groups.append(
                (stream.support(starts, page_counts).tolist(), thresholds.tolist())
            )
        blocks = list(
            map(Block, *(field.to_pylist() for field in stream.blocks.flatten()))
        )
        results, offset = [], 0
        rows = zip(shard["page_id"], shard["url"], stream.blocks_per_page)
        for page_idx, (page_id, url, n_blocks) in enumerate(rows):
            page_slice = slice(offset, offset := offset + n_blocks)
            page_groups = [
                (group_support[page_slice], thresholds[page_idx])
                for group_support, thresholds in groups
            ]
            extracted = _extract_page_text(
                blocks[page_slice], support[page_slice], page_groups
            )
            results.append((page_id.as_py(), url.as_py(), *extracted))
        return pa.Table.from_struct_array(pa.array(results, pa.struct(_RESULT_SCHEMA)))

    counts_schema = from_arrow_schema(_COUNTS_SCHEMA)
    prefixes = shards.applyInArrow(emit_prefixes, from_arrow_schema(_PREFIXES_SCHEMA))
    shared_prefixes = prefixes.groupBy("host", "shard").applyInArrow(
        _find_shared_prefixes, prefixes.schema
    )
    with_prefixes = shards.cogroup(shared_prefixes.groupBy("host", "shard"))
    host_counts = _aggregate_host_counts(
        with_prefixes.applyInArrow(count_substrings, counts_schema), rule.pages
    )
    with_host_counts = shards.cogroup(host_counts.groupBy("host", "shard"))
    group_counts = with_host_counts.applyInArrow(count_by_page_group, counts_schema)
    totals = host_counts.union(
        _aggregate_host_counts(group_counts, rule.template_pages)
    ).groupBy("host", "shard")
    return shards.cogroup(totals).applyInArrow(
        remove_boilerplate, from_arrow_schema(_RESULT_SCHEMA)
    )
