"""Tests for classifying resolution notes by outcome theme. The notes are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support import evaluate, run_reference_query, sample_dir
from wardlight.analysis.themes import classify_theme
from wardlight.queries import workload

EXPECTED_THEMES = {
    "The pipe was REPAIRED.": "fixed",
    "Inspectors  found\nno evidence of rats.": "nothing_found",
    "Unable to gain access; please call again.": "no_access",
    "Closed as a duplicate of an earlier report.": "duplicate",
    "This was referred to the water company.": "referred",
    "The fault has not yet been fixed.": "in_progress",
    "Made the kerb safe for now; it will be replaced.": "temporary_fix",
    "A summons was issued.": "enforcement",
    "The main could not be repaired.": "not_fixed",
    "The condition was not corrected.": "not_fixed",
    "Nothing was fixed.": "not_fixed",
    "The graffiti hasn’t been removed.": "not_fixed",
    "The landlord never replaced the boiler.": "not_fixed",
    "The contractor failed to get the drain cleared.": "not_fixed",
    "Neither lamp was made safe.": "not_fixed",
    "No summons was issued.": "other",
    "A warning was not needed.": "other",
    "This is not a duplicate, and it was not withdrawn.": "other",
    "No summons was issued because the owner had corrected the fault.": "fixed",
    "The valve wasn't repaired but was replaced, and the yard cleaned.": "fixed",
    "The lock was mended at no cost.": "fixed",
    "The hedge must be removed by the owner.": "in_progress",
    "Crew could not gain access, so the leak was not repaired.": "no_access",
    "The sign was prefixed with a number.": "other",
    "Some long preamble. " * 5000 + "The caller withdrew the request.": "withdrawn",
    " ": "no_note",
    None: "no_note",
}


def test_classifies_full_note_text_ignoring_case_and_whitespace(spark):
    assert evaluate(spark, classify_theme("note"), note=list(EXPECTED_THEMES)) == list(
        EXPECTED_THEMES.values()
    )


def test_assigns_one_theme_per_row_with_under_one_percent_unclassified(spark):
    data_dir = sample_dir("sf0.01")
    themes_df = workload.resolution_themes(spark, data_dir)
    totals_df = themes_df.groupBy("agency").agg(F.sum("request_count"), F.sum("share"))
    expected_counts = run_reference_query(
        "SELECT agency_tidy, count(*) FROM requests GROUP BY 1", data_dir
    )
    assert sorted(totals_df.collect()) == [
        (*row, pytest.approx(1)) for row in sorted(expected_counts)
    ]
    unclassified_count = sum(
        row.request_count for row in themes_df.filter("theme = 'other'").collect()
    )
    assert unclassified_count < 0.01 * sum(
        row_count for _, row_count in expected_counts
    )
