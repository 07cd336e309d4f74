"""From raw documents to shuffled token ids: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus table directory, and processes
the full output of the previous stage. All stages but the last preserve the `documents` schema.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm import queries
from wardlight.llm.exact_dedup import HashIndex
from wardlight.llm.mixing import mix_sources
from wardlight.llm.simhash import drop_near_duplicates
from wardlight.scratch import materialize, scratch_scope
from wardlight.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity model on the labels in `sf_dir` and drop the documents it flags."""
    return queries.fit_default_toxicity_model(spark, docs, sf_dir).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the first of each group."""
    return HashIndex.build(docs).kept_documents()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each SimHash cluster (4-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights and shuffle. Upsampled rows keep their `doc_id`."""
    return mix_sources(
        docs, queries.SOURCE_WEIGHTS, queries.OTHER_SOURCE_WEIGHT, annotate=False
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with byte-level BPE and flag whether it decodes to the original text."""
    round_trips = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    encoded = queries.load_default_bpe().round_trip(docs)
    return encoded.select(
        "doc_id", "source", "n_tokens", "token_ids", round_trips.alias("round_trips")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixture", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output in the shared scratch directory."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, keeping only the final output."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder that holds the corpus tables"
    )
    parser.add_argument(
        "--out", required=True, help="a new folder for the token ids, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
