"""Test license scanning against known cases and reference implementations, using synthetic text."""

from importlib.resources import files

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows
from wardlight.llm.arrays import window_hashes
from wardlight.llm.license_scan import (
    GRAM,
    MIN_COVERAGE,
    WINDOW,
    _Scanner,
    banded_alignment,
    scan_licenses,
    winnow,
)
from wardlight.llm.license_templates import TEMPLATES, Template

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
SYMBOLS = st.lists(st.integers(0, 3), max_size=25)
MIT_TERMS = next(
    tmpl.text for tmpl in TEMPLATES if tmpl[:2] == ("MIT", "terms")
).split()


@pytest.fixture(scope="module")
def scan():
    return _Scanner(list(TEMPLATES), MIN_COVERAGE).scan


@settings(deadline=None, database=None, derandomize=True)
@given(SYMBOLS)
def test_winnowing_selects_min_hash_per_window(symbols):
    letters = np.array(symbols, np.uint64)
    hashes = window_hashes(letters, GRAM).tolist()
    windows = [hashes[i : i + WINDOW] for i in range(len(hashes) - WINDOW + 1)]
    assert set(winnow(letters)[1].tolist()) == set(map(min, windows))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(SYMBOLS, SYMBOLS, st.integers(-5, 5), st.integers(0, 30))
def test_banded_alignment_matches_full_dp_table_within_band(
    left, right, diagonal, band
):
    dp_table = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        if abs(j - i - diagonal) <= band:
            match_score = 2 if left[i] == right[j] else -1
            gap_score = max(dp_table[i, j + 1], dp_table[i + 1, j]) - 1
            dp_table[i + 1, j + 1] = max(0, dp_table[i, j] + match_score, gap_score)
    score, matched = banded_alignment(left, right, diagonal, band)
    assert score == dp_table.max() and all(
        left[i] == right[j] for i, j in matched.items()
    )


def test_each_template_matches_itself_with_full_coverage(scan):
    for seed, template in enumerate(TEMPLATES):
        license_text = template.text.replace("[", "").replace("]", "").strip(" \n.")
        prefix = f"🙂 {prose(seed)}\n"
        (match,) = scan(f"{prefix}{license_text}. {prose(seed + 1)}")
        span = len(prefix), len(prefix) + len(license_text)
        assert match[:5] == (template.license, template.kind, *span, 1.0)


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("DISTRIBUTED   UNDER THE\n * MIT-license", ["MIT"]),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0"],
        ),
        (
            "Licensed under CC BY-NC 4.0. All rights reserved",
            ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED],
        ),
        ("All rights reserved. " * 3, [ALL_RIGHTS_RESERVED] * 3),
        ("Released under the Acme License.", []),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("The general public is under the impression that all rights are equal.", []),
    ],
)
def test_distinguishes_similar_license_notices(scan, text, licenses):
    assert [match.license for match in scan(text)] == licenses


def test_reports_coverage_for_edited_terms_and_ignores_fragments(scan):
    edited = [
        *MIT_TERMS[:20],
        "a",
        "few",
        "more",
        "words",
        *MIT_TERMS[20:50],
        *MIT_TERMS[58:],
    ]
    (match,) = scan(" ".join(edited))
    word_count = len(MIT_TERMS) + MIT_TERMS.count("and/or")
    assert (match.license, match.coverage) == ("MIT", (word_count - 8) / word_count)
    assert scan(" ".join(MIT_TERMS[:30])) == []


def test_span_and_coverage_are_based_on_full_license_text(scan):
    opening = " ".join(MIT_TERMS[: MIT_TERMS.index("Software.") + 1])
    full_text = f"""{opening}
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
        PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
        FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE"""
    assert [match[:5] for match in scan(full_text)] == [
        ("MIT", "terms", 0, len(full_text), 1.0)
    ]
    (partial_match,) = scan(opening)
    assert partial_match.license == "MIT" and 0.45 < partial_match.coverage < 0.55


def test_long_license_matches_once_and_similar_license_does_not_match(scan):
    terms = (
        (files("wardlight.llm") / "licenses" / "GPL-3.0.txt").read_text("utf-8").strip()
    )
    assert [match[:5] for match in scan(terms)] == [
        ("GPL-3.0", "terms", 0, len(terms) - 2, 1.0)
    ]
    # Synthetic variant: the same terms under a different license name.
    variant = terms.replace("GNU General", "GNU Affero General")
    assert ("GPL-3.0", "terms") not in [match[:2] for match in scan(variant)]


def test_handles_edge_cases_and_notice_at_end_of_long_text(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (99, f"{prose(1, 50_000)} Released under the MIT License."),
    ]
    result_df = scan_licenses(with_clashing_columns(make_documents_df(spark, rows)))
    expected = [(doc_id, ["MIT"] if doc_id == 99 else []) for doc_id, _ in rows]
    assert_same_rows(result_df.select("doc_id", "licenses").collect(), expected)
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_custom_templates(spark):
    docs = make_documents_df(spark, [(1, "Все права защищены!")])
    (row,) = scan_licenses(
        docs, [Template("Own", "notice", "все права защищены")]
    ).collect()
    assert list(map(tuple, row.matches)) == [("Own", "notice", 0, 18, 1.0, 6)]
    with pytest.raises(ValueError, match="11 letters"):
        scan_licenses(docs, [Template("Own", "notice", "too short")])
