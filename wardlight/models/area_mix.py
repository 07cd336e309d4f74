"""K-means clustering of postal areas by complaint type distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.functions.text import parse_postal_code
from wardlight.operators.counting import count_by
from wardlight.operators.ordering import with_position
from wardlight.operators.skew import broadcast_if_small
from wardlight.operators.staging import filter_valid_created_time, normalize_labels
from wardlight.scratch import materialize, materialize_with_metrics

_MAX_ATTEMPTS = 10
_MAX_ITERATIONS = 1000


def _compute_type_shares(staged: DataFrame, min_requests: int) -> tuple[DataFrame, int]:
    """Return complaint type `positions` and `shares` per postal code, and the number of types."""
    requests_df = normalize_labels(
        filter_valid_created_time(staged), "complaint_type"
    ).withColumn("code", parse_postal_code("incident_zip"))
    counts_df = materialize(
        count_by(requests_df, ["code", "complaint_type"], "n"), "pairs"
    )
    types_df = counts_df.select("complaint_type").distinct()
    types_df, n_types = with_position(types_df, [F.asc("complaint_type")])
    shares_df = (
        counts_df.filter("code IS NOT NULL")
        .join(broadcast_if_small(types_df), "complaint_type")
        .groupBy(F.col("code").alias("incident_zip"))
        .agg(
            F.sum("n").alias("request_count"),
            F.expr("sort_array(collect_list(struct(position, n))) AS counts"),
        )
        .filter(F.col("request_count") >= min_requests)
        .selectExpr(
            "incident_zip",
            "request_count",
            "counts.position AS positions",
            "transform(counts.n, n -> n / request_count) AS shares",
        )
    )
    return materialize(shares_df, "areas"), n_types


def _with_feature_vectors(shares_df: DataFrame, n_types: int) -> DataFrame:
    """Add a sparse vector column `features`, built via JSON to stay in the JVM."""
    vector_sql = f"named_struct('type', 0, 'size', {n_types}, 'indices', positions, 'values', shares)"
    vector_json = F.expr(f"to_json(struct({vector_sql} AS v))")
    parsed = F.from_json(vector_json, StructType().add("v", VectorUDT()))
    return shares_df.withColumn("features", parsed.v)


def _with_clusters(
    areas_df: DataFrame, n_types: int, clusters: int, seed: int
) -> DataFrame:
    """Add each area's k-means `cluster`, retrying until a fit converges with no empty clusters."""
    distinct_df, metrics = materialize_with_metrics(
        count_by(areas_df, ["positions", "shares"], "n"), "mixes"
    )
    k = min(clusters, metrics["rows"])
    if k < 2:
        return areas_df.withColumn("cluster", F.lit(0))
    for attempt in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=k,
            weightCol="n",
            predictionCol="cluster",
            tol=1e-9,
            maxIter=_MAX_ITERATIONS,
            seed=seed + attempt,
            initMode="random" if attempt % 2 else "k-means||",
        ).fit(_with_feature_vectors(distinct_df, n_types))
        sizes = model.summary.clusterSizes
        if len(sizes) == k and all(sizes) and model.summary.numIter < _MAX_ITERATIONS:
            return model.transform(_with_feature_vectors(areas_df, n_types)).drop(
                "features"
            )
    raise RuntimeError(
        f"k-means found no {k} stable clusters in {_MAX_ATTEMPTS} attempts"
    )


def cluster_areas_by_mix(
    staged: DataFrame, clusters: int = 4, min_requests: int = 5, seed: int = 1
) -> DataFrame:
    """Return each postal code's cluster and the distance from its type shares to the centroid.

    Clusters are numbered in order of their smallest postal code. Vectors stay sparse throughout,
    so cost scales with row count even when one-off spellings inflate the number of types.
    """
    areas_df = materialize(
        _with_clusters(*_compute_type_shares(staged, min_requests), clusters, seed),
        "assigned",
    )
    sizes_df = areas_df.groupBy("cluster").agg(
        F.expr("count(*) AS areas"), F.expr("min(incident_zip) AS first")
    )
    sizes_df = sizes_df.withColumn(
        "cluster_no", F.expr("row_number() OVER (ORDER BY first)")
    )
    exploded_df = areas_df.join(sizes_df, "cluster").selectExpr(
        "incident_zip",
        "request_count",
        "cluster_no",
        "areas",
        "inline(arrays_zip(positions, shares)) AS (position, share)",
    )
    centroids_df = exploded_df.groupBy("cluster_no", "position").agg(
        F.expr("sum(share) / max(areas) mean")
    )
    norms_df = centroids_df.groupBy("cluster_no").agg(
        F.expr("sum(mean * mean) AS norm"), F.expr("count(*) AS types")
    )
    # Types absent from an area contribute the remainder of the centroid's squared norm.
    absent_types_sql = (
        "IF(count(*) = max(types), 0, greatest(max(norm) - sum(mean * mean), 0))"
    )
    return (
        exploded_df.join(centroids_df, ["cluster_no", "position"])
        .join(norms_df, "cluster_no")
        .groupBy("incident_zip", "request_count", "cluster_no")
        .agg(
            F.expr(f"sqrt(sum(pow(share - mean, 2)) + {absent_types_sql}) AS distance")
        )
    )
