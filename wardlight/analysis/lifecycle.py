"""Request state transitions between fetches. The marts show only each request's latest state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.text import fill_unknown, is_not_blank, spelling_key
from wardlight.operators.history import build_request_history
from wardlight.scratch import materialize


def _get_version_transitions(history: DataFrame) -> DataFrame:
    """Pair each version's cleaned `agency` and `is_closed` with those of the next version."""
    versions = history.select(
        "unique_key",
        "version_no",
        fill_unknown("agency").alias("agency"),
        is_not_blank("closed_date").alias("is_closed"),
    )
    next_versions = versions.filter("version_no > 1").selectExpr(
        "unique_key",
        "version_no - 1 AS version_no",
        "agency AS next_agency",
        "is_closed AS next_is_closed",
    )
    # Unlike a window, a self-join spreads a request with many versions across tasks, avoiding skew.
    return versions.join(next_versions, ["unique_key", "version_no"], "left")


def agency_handoffs(history: DataFrame) -> DataFrame:
    """Count handoffs and distinct requests for each pair of agencies in the request history.

    A pair with many handoffs suggests a complaint type that is misrouted at intake. Agency names
    are normalized for case and spacing, and a request whose agency becomes blank keeps its last
    known agency.
    """
    agency_versions = history.filter(is_not_blank("agency")).select(
        "unique_key",
        F.col("valid_from").alias("ingested_at"),
        spelling_key("agency").alias("agency"),
        *(
            F.lit("").alias(ignored_column)
            for ignored_column in ("status", "closed_date")
        ),
    )
    return (
        _get_version_transitions(
            materialize(build_request_history(agency_versions), "agencies")
        )
        .filter("next_agency != agency")
        .groupBy(
            F.col("agency").alias("from_agency"),
            F.col("next_agency").alias("to_agency"),
        )
        .agg(
            F.count("*").alias("handoff_count"),
            F.count_distinct("unique_key").alias("request_count"),
        )
    )


def reopening_rates(history: DataFrame) -> DataFrame:
    """Compute each agency's share of closed requests that later reopened, from the request history.

    A fast closure time means little where this share is high.
    """
    return (
        _get_version_transitions(history)
        .filter("is_closed")
        .groupBy("agency", "unique_key")
        .agg(F.expr("any(NOT next_is_closed) AS reopened"))
        .groupBy("agency")
        .agg(
            F.count("*").alias("closed_count"),
            F.count_if("reopened").alias("reopened_count"),
        )
        .withColumn("reopened_share", F.expr("reopened_count / closed_count"))
    )
