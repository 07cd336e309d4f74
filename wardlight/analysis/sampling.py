"""Deterministic sampling of requests for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.times import month_bucket
from wardlight.operators.counting import count_by
from wardlight.operators.ordering import top_per_group
from wardlight.operators.staging import filter_valid_created_time, normalize_labels
from wardlight.operators.versions import current_requests
from wardlight.scratch import materialize


def stratified_sample(raw: DataFrame, per_stratum: int = 50) -> DataFrame:
    """Sample up to `per_stratum` requests per month and borough, weighted to the stratum size.

    The keys with the smallest SHA-256 digests are selected, so the sample is reproducible.
    """
    stratum_keys = ["month_start", "borough"]
    requests = normalize_labels(
        filter_valid_created_time(current_requests(raw, ["created_date", "borough"])),
        "borough",
    )
    month = month_bucket("created_datetime").alias("month_start")
    sampling_frame = materialize(
        requests.select("unique_key", month, "borough"), "frame"
    )
    return (
        top_per_group(
            sampling_frame, stratum_keys, [F.sha2("unique_key", 256)], per_stratum
        )
        .join(count_by(sampling_frame, stratum_keys, "stratum_size"), stratum_keys)
        .selectExpr(
            "unique_key",
            *stratum_keys,
            "stratum_size",
            f"stratum_size / least(stratum_size, {per_stratum}) AS weight",
        )
    )
