"""Predict the responding agency for a request that has no complaint type yet.

The model counts requests per feature value and agency, and applies back-off smoothing from specific
to general features: descriptor and location type, then descriptor, then descriptor tokens and the
other inputs. The last level is weighted below a single request, so a descriptor seen in training
takes precedence however rare it is, and tokens only matter for unseen descriptors and ties.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.text import is_not_blank
from wardlight.models.storage import load_table, store_table
from wardlight.operators.counting import count_by, sum_counts
from wardlight.operators.skew import prepare_lookup, broadcast_if_small
from wardlight.operators.staging import normalize_labels

INPUT_COLUMNS = ("descriptor", "location_type", "open_data_channel_type", "borough")

# Smoothing pseudo-counts: the weight of the prior, in requests, at each back-off level.
_DESCRIPTOR_WEIGHT = 4.0
_HINT_WEIGHT = 0.5
_DOUBT = 2.0


def _explode_features(df: DataFrame) -> DataFrame:
    """Explode each row into one row per feature, with its type in `kind` and value in `clue`."""
    scalar_columns = {
        "descriptor": F.col("descriptor"),
        "descriptor_and_location": F.concat_ws(" / ", "descriptor", "location_type"),
        "location": F.col("location_type"),
        "channel": F.col("open_data_channel_type"),
        "borough": F.col("borough"),
        "default": F.lit(""),
    }
    tokens = F.array_distinct(
        F.regexp_extract_all(F.lower("descriptor"), F.lit(r"(?U)\w+"), 0)
    )

    def build_feature(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("clue"))

    scalar_features = F.array(
        *(build_feature(kind, value) for kind, value in scalar_columns.items())
    )
    token_features = F.transform(tokens, lambda token: build_feature("word", token))
    return df.select("*", F.inline(F.concat(scalar_features, token_features)))


def train_routing(staged: DataFrame, model_dir: str) -> None:
    """Store the request count per feature and agency (`hits`) and per feature (`support`)."""
    labelled = normalize_labels(
        staged.filter(is_not_blank("agency")), "agency", *INPUT_COLUMNS
    )
    features = _explode_features(count_by(labelled, [*INPUT_COLUMNS, "agency"], "hits"))
    support = F.sum("hits").over(Window.partitionBy("kind", "clue"))
    counts = sum_counts(features, ["kind", "clue", "agency"], ["hits"]).withColumn(
        "support", support
    )
    store_table(counts, model_dir, "routing_counts")


def _smoothed_share(hits_column: str, prior: Column, prior_weight: float) -> Column:
    """Return an agency's share of hits, smoothed towards `prior` by `prior_weight` pseudo-counts."""
    hits = F.zeroifnull(hits_column)
    support = F.sum(hits).over(Window.partitionBy(*INPUT_COLUMNS))
    return (hits + prior_weight * prior) / (support + prior_weight)


def suggest_agency(staged: DataFrame, model_dir: str) -> DataFrame:
    """Return the requests with normalized inputs, `predicted_agency` and its `confidence`."""
    counts = load_table(staged.sparkSession, model_dir, "routing_counts")
    normalized = normalize_labels(staged, *INPUT_COLUMNS)
    descriptor_kinds = ("descriptor", "descriptor_and_location")
    descriptor_share = _smoothed_share("descriptor_hits", F.col("hint"), _HINT_WEIGHT)
    confidence = _smoothed_share(
        "descriptor_and_location_hits", descriptor_share, _DESCRIPTOR_WEIGHT
    )
    predictions = (
        _explode_features(normalized.select(*INPUT_COLUMNS).distinct())
        .join(broadcast_if_small(counts), ["kind", "clue"])
        .groupBy(*INPUT_COLUMNS, "agency")
        .agg(
            *(
                F.expr(f"max(IF(kind = '{kind}', hits, NULL)) AS {kind}_hits")
                for kind in descriptor_kinds
            ),
            F.expr(
                f"max(IF(kind IN {descriptor_kinds}, 0, hits / (support + {_DOUBT}D))) AS hint"
            ),
        )
        .withColumn("confidence", confidence)
        .groupBy(*INPUT_COLUMNS)
        .agg(
            F.expr(
                "min(struct(-confidence, agency AS predicted_agency, confidence)) AS best"
            )
        )
    )
    return normalized.join(
        prepare_lookup(predictions, "suggestions"), list(INPUT_COLUMNS), "left"
    ).select(*staged.columns, "best.predicted_agency", "best.confidence")
