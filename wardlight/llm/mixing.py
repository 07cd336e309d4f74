"""Resample sources to target mixture weights using Poisson sampling."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.operators.skew import prepare_lookup
from wardlight.scratch import materialize_with_metrics

# Maximum copies of a document per batch. Larger counts are split across tasks before exploding.
COPIES_PER_BATCH = 1024


def compute_sampling_rates(
    docs_df: DataFrame,
    weights: Mapping[str, float],
    default_weight: float = 0.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return (source, rate), the expected copies per document needed to meet the target weights.

    The mixture is `epochs` times the size of the corpus, and each source's share is its weight
    divided by the total weight of the sources present. Both are measured in documents, or in
    `size` if given (e.g. a token count). Unlisted sources, including the null source, use
    `default_weight`. A source with zero total size has rate 0.
    """
    if not all(
        0 <= value < math.inf for value in (*weights.values(), default_weight, epochs)
    ):
        raise ValueError("weights and epochs must be finite and not negative")
    weight = F.lit(float(default_weight))
    if weights:
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit(list(map(float, weights.values())))
        )
        weight = F.coalesce(F.try_element_at(weight_map, F.col("source")), weight)
    doc_size = F.lit(1) if size is None else F.greatest(size, F.lit(0))
    sources_df, totals = materialize_with_metrics(
        docs_df.groupBy("source")
        .agg(F.sum(doc_size).cast("double").alias("amount"))
        .withColumn("weight", F.when(F.col("amount") > 0, weight).otherwise(0.0)),
        "sources",
        amount=F.sum("amount"),
        # Use an exact decimal sum so that the rates do not depend on task completion order.
        weight=F.sum(F.col("weight").cast("decimal(38, 18)")),
    )
    size_per_weight = (
        epochs * totals["amount"] / float(totals["weight"]) if totals["weight"] else 0.0
    )
    rate = F.try_divide(F.col("weight") * size_per_weight, F.col("amount"))
    return sources_df.select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def _build_poisson_cdf_tables(rates_df: DataFrame) -> DataFrame:
    """Tabulate the Poisson CDF, starting at count `fewest`, for each source with a positive rate.

    The truncated tails have a probability below double precision. Accumulating the log ratios of
    consecutive terms avoids underflow at any rate.
    """
    rate = F.col("rate")
    half_width = 9 * F.sqrt(rate) + 12
    counts = F.sequence(
        F.greatest(F.floor(rate - half_width), F.lit(0)), F.ceil(rate + half_width)
    )
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("count").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        rates_df.filter(rate > 0)
        .withColumn("count", F.explode(counts))
        .withColumn(
            "log_mass",
            F.sum(F.log(rate / F.greatest("count", F.lit(1)))).over(running_window),
        )
        .withColumn(
            "mass", F.exp(F.col("log_mass") - F.max("log_mass").over(source_window))
        )
        .withColumn("at_most", F.sum("mass").over(running_window))
        .withColumn("at_most", F.col("at_most") / F.max("at_most").over(source_window))
        .groupBy("source", "rate")
        .agg(
            F.min("count").alias("fewest"),
            F.sort_array(F.collect_list("at_most")).alias("cdf"),
        )
    )


def mix_sources(
    docs_df: DataFrame,
    weights: Mapping[str, float],
    default_weight: float = 0.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and shuffle their order.

    Each document gets a uniform value from a hash of the seed, id and text. The inverse Poisson
    CDF at its source's rate (see `compute_sampling_rates`) maps that value to a copy count, so the
    result is deterministic across task retries and clusters. If `annotate` is set, the output
    includes `repetition_rate`, a zero-based `copy` index and the sort key `shuffle_key`.

    Null ids and texts are hashed like any other value. Duplicate rows each count towards their
    source's size and get the same number of copies.
    """
    rates_df, metrics = materialize_with_metrics(
        compute_sampling_rates(docs_df, weights, default_weight, epochs, size),
        "rates",
        most=F.max("rate"),
    )
    cdf_df = prepare_lookup(_build_poisson_cdf_tables(rates_df), "poisson")
    # Alias the input columns by position to avoid name collisions with the working columns.
    input_aliases = [f"own_{index}" for index in range(len(docs_df.columns))]
    hashed_df = docs_df.select("*", "source", F.xxhash64(F.lit(seed), "doc_id", "text"))
    uniform = F.shiftrightunsigned("lot", 11) / float(2**53)
    num_copies = F.col("fewest") + F.size(
        F.filter("cdf", lambda cdf_value: cdf_value <= uniform)
    )
    batches_df = (
        hashed_df.toDF(*input_aliases, "drawn_from", "lot")
        .join(cdf_df, F.expr("drawn_from <=> source"))
        .select(
            *input_aliases,
            "lot",
            F.col("rate").alias("repetition_rate"),
            (num_copies - 1).alias("last"),
        )
        .filter(F.col("last") >= 0)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), "last", F.lit(COPIES_PER_BATCH)))
        )
    )
    if (metrics["most"] or 0) > COPIES_PER_BATCH:
        # An explicit partition count stops AQE from coalescing small partitions before the explode.
        num_partitions = int(
            docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        batches_df = batches_df.repartition(num_partitions, "lot", "first")
    batch_end = F.least("last", F.col("first") + COPIES_PER_BATCH - 1)
    output_columns = dict(zip(docs_df.columns, input_aliases))
    if annotate:
        output_columns |= {
            name: name for name in ("repetition_rate", "copy", "shuffle_key")
        }
    return (
        batches_df.withColumn("copy", F.explode(F.sequence("first", batch_end)))
        .withColumn("shuffle_key", F.xxhash64("lot", "copy"))
        .orderBy("shuffle_key")
        .select(
            *(
                F.col(internal_name).alias(name)
                for name, internal_name in output_columns.items()
            )
        )
    )
