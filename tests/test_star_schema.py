"""Tests that surrogate keys stay stable across incremental, replayed and interrupted loads."""

from tests.support import (
    assert_rows,
    raw_table,
    request,
    make_fetch_timestamp,
    stopping_at_note,
)
from wardlight.plans.star_schema import StarSchema, find_foreign_key_violations
from wardlight.scratch import new_scratch_path

FIRST_BATCH = [
    request("1", complaint_type="Tree"),
    request("2", complaint_type=" Noise", closed_date="2025-01-02T00:00:00"),
    request("3", complaint_type="Undated", created_date=None),
    request(" ", complaint_type="Keyless"),
]
SECOND_BATCH = [
    request("1", complaint_type="Leak", ingested_at=make_fetch_timestamp(2)),
    request("2", complaint_type="Stale", ingested_at=None),
    request("4", complaint_type=None),
]


def test_surrogate_keys_are_stable_after_interrupted_and_replayed_loads(
    spark, warehouse
):
    folder = new_scratch_path(spark, "star")
    # Fail at the third commit: the first load has merged its requests but is not yet published.
    with stopping_at_note(3):
        StarSchema(warehouse, folder).load(raw_table(spark, FIRST_BATCH), 1)
    star = StarSchema(warehouse, folder)
    assert not warehouse.exists(star.fact_table)
    for load_id, rows in [(2, SECOND_BATCH), (1, FIRST_BATCH), (2, SECOND_BATCH)]:
        star.load(raw_table(spark, rows), load_id)

    member_totals_df = star.member_totals()
    columns = [
        "member_id",
        "complaint_type",
        "first_load",
        "request_count",
        "open_request_count",
    ]
    assert_rows(
        member_totals_df.filter("dimension = 'complaint'").select(*columns),
        (1, "Noise", 1, 1, 0),
        (2, "Tree", 1, 0, 0),
        (3, "Leak", 2, 1, 1),
        (4, "UNKNOWN", 2, 1, 1),
    )
    dimension_totals_df = member_totals_df.groupBy("dimension").sum("request_count")
    assert_rows(dimension_totals_df, ("geography", 3), ("agency", 3), ("complaint", 3))
    assert "string" not in dict(warehouse.read(star.fact_table).dtypes).values()


def test_load_rewrites_only_affected_month_partitions(spark, warehouse):
    def make_request(key, month, **overrides):
        return request(key, created_date=f"2025-{month:02}-28T10:00:00", **overrides)

    def read_facts():
        facts_df = warehouse.read(star.fact_table)
        return facts_df.selectExpr(
            "month(created_date) month", "request_count", "input_file_name()"
        )

    star = StarSchema(warehouse, new_scratch_path(spark, "star"))
    star.load(
        raw_table(
            spark, [make_request("1", 1), make_request("2", 2), make_request("3", 3)]
        ),
        1,
    )
    february_rows = read_facts().filter("month = 2").collect()
    updates_df = raw_table(
        spark, [make_request("1", 3, ingested_at=make_fetch_timestamp(2))]
    )
    # The third load contains no changes, so it has no partitions to write.
    for load_id in (2, 3):
        star.load(updates_df, load_id)
        assert_rows(read_facts().select("month", "request_count"), (2, 1), (3, 2))
        assert read_facts().filter("month = 2").collect() == february_rows


def test_reports_foreign_keys_with_missing_or_duplicate_dimension_rows(spark):
    facts_df = spark.createDataFrame(
        [(1,), (2,), (2,), (3,), (None,)], "agency_id BIGINT"
    )
    dimension_df = spark.createDataFrame([(1,), (2,), (2,)], "member_id BIGINT")
    assert_rows(
        find_foreign_key_violations(facts_df, {"agency": dimension_df}),
        ("agency", 2, 2),
        ("agency", 3, 0),
        ("agency", None, 0),
    )
