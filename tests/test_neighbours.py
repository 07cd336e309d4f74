"""Test area adjacency, local Moran's I and complaint associations against hand-computed values."""

import pytest

from tests.support import assert_rows, request, make_staged_df, values
from tests.test_areas import BOARD, make_board_profiles
from wardlight.analysis.associations import complaint_associations
from wardlight.analysis.equity import neighbour_contrast
from wardlight.operators.adjacency import find_adjacent_areas
from wardlight.sources.tables import SCHEMAS


def box(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def make_board_boundaries(spark, *rings):
    rows = [
        (ring_id, BOARD, code, [(float(lon), float(lat)) for lon, lat in ring])
        for ring_id, (code, ring) in enumerate(rings)
    ]
    return spark.createDataFrame(rows, SCHEMAS["area_boundaries"])


def test_adjacency_finds_touching_and_overlapping_areas_without_duplicates(spark):
    concave_ring = [
        (0, 0),
        (9, 0),
        (9, 9),
        (6, 9),
        (6, 5),
        (3, 5),
        (3, 9),
        (0, 9),
        (0, 0),
    ]
    boundaries_df = make_board_boundaries(
        spark,
        ("a", concave_ring),
        ("corner", box(9, 9, 10, 10)),
        ("crossing", box(-1, 1, 10, 2)),
        ("enclosed", box(1, 3, 2, 4)),
        ("in the notch", box(4, 6, 5, 8)),
        ("just near", box(1, -1, 2, -0.0000009)),
        ("just apart", box(3, -1, 4, -0.0000011)),
        ("two parts", box(-1, 4, 0, 5)),
        ("two parts", box(-1, 6, 0, 7)),
        ("a line", [(0, 8), (-1, 8), (0, 8)]),
        ("not finite", box(7, 3, 8, "nan")),
    )
    adjacent_codes = ["corner", "crossing", "enclosed", "just near", "two parts"]
    expected_pairs = [
        pair for code in adjacent_codes for pair in (("a", code), (code, "a"))
    ]
    assert_rows(find_adjacent_areas(boundaries_df).drop("area_type"), *expected_pairs)


def run_neighbour_contrast(spark, board_codes):
    """Run neighbour_contrast with one request per entry in board_codes.

    The adjacent boards are a-b, b-c and d-e. Board e has no population data.
    """
    west_edges = {"a": 0, "b": 1, "c": 2, "d": 5, "e": 6}
    boundaries_df = make_board_boundaries(
        spark, *((code, box(west, 0, west + 1, 1)) for code, west in west_edges.items())
    )
    profiles_df = make_board_profiles(
        spark, *((code, 2023, 10_000, 1) for code in [*"abcd", "undrawn"])
    )
    staged_df = make_staged_df(
        spark, [request(community_board=code) for code in board_codes]
    )
    return neighbour_contrast(staged_df, profiles_df, boundaries_df).drop("area_type")


def test_local_moran_identifies_clusters_and_outliers(spark):
    # The rates 5, 2, 0 and 1 have mean 2 and variance 3.5.
    assert_rows(
        run_neighbour_contrast(spark, "aaaaabbde"),
        ("a", 5.0, 1, 2.0, 0.0, "high-low"),
        ("b", 2.0, 2, 2.5, 0.0, "low-high"),
        ("c", 0.0, 1, 2.0, 0.0, "low-low"),
        ("d", 1.0, 0, None, None, None),
    )
    # The rates 4, 4, 0 and 0 are each one standard deviation from the mean.
    actual = values(
        run_neighbour_contrast(spark, "aaaabbbb"), "area_code", "local_moran", "pattern"
    )
    assert actual[:3] == [
        ("a", 1.0, "high-high"),
        ("b", 0.0, "high-low"),
        ("c", -1.0, "low-high"),
    ]


def test_equal_rates_yield_null_local_moran_and_pattern(spark):
    actual = values(
        run_neighbour_contrast(spark, "abcd"),
        "neighbour_rate",
        "local_moran",
        "pattern",
    )
    assert set(actual) == {(1.0, None, None), (None, None, None)}


@pytest.mark.parametrize("block_types", [1, 256])
def test_associations_include_types_cooccurring_in_three_baskets(spark, block_types):
    baskets = {
        ("40.7", "2025-01"): ["Leak", "Mould", "Mould", "Rats"],
        ("40.7", "2024-01"): ["Leak", " Mould ", "Rats"],
        ("40.8", "2025-01"): ["Leak", "mould"],
        ("40.80", "2025-01"): ["Mould"],
        ("40.9", "2025-01"): ["Leak"],
        ("40.9", "2025-02"): ["Rats"],
        ("40.9", "2025-03"): [" ", None],
        ("0", "2025-01"): ["Leak", "Rats"],
        ("40.7", "2025-13"): ["Leak", "Rats"],
    }
    rows = [
        request(
            latitude=latitude,
            created_date=f"{month}-05T10:00:00",
            complaint_type=complaint_type,
        )
        for (latitude, month), complaint_types in baskets.items()
        for complaint_type in complaint_types
    ]
    associations_df = complaint_associations(
        make_staged_df(spark, rows), block_types=block_types
    )
    assert_rows(associations_df, ("Leak", "Mould", 3, 4, 3, 0.75, 1.0, 1.25))
