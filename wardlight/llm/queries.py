"""Queries that run each operator with default settings on the full tables of a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic)
and `pages` (page_id, url, html). Vocabulary files are read from `tokenizer_dir`, which defaults to
the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.byte_bpe import ByteBpe, read_ranks
from wardlight.llm.exact_dedup import HashIndex
from wardlight.llm.html_extraction import extract_main_text
from wardlight.llm.license_scan import scan_licenses
from wardlight.llm.minhash import OnePermutationMinHash
from wardlight.llm.mixing import mix_sources
from wardlight.llm.simhash import near_duplicate_groups
from wardlight.llm.token_counts import COUNT_COLUMNS, count_tokens, read_word_pieces
from wardlight.llm.token_store import TokenStore
from wardlight.llm.toxicity import ToxicityModel, fit_toxicity
from wardlight.scratch import new_scratch_path
from wardlight.sources.tables import table_path

# Target mixture: three upweighted sources, with all other sources weighted equally.
SOURCE_WEIGHTS = {"src0": 4.0, "src1": 3.0, "src2": 2.0}
OTHER_SOURCE_WEIGHT = 1.0
END_OF_DOCUMENT_ID = 1

# Independent reference implementation of `exact_dedup` in DuckDB SQL.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY content) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER (PARTITION BY content ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM texts
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table_name))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def held_out() -> Column:
    """Return a predicate for the one-third holdout split. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_default_toxicity_model(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled in `data_dir`, excluding the holdout split."""
    return fit_toxicity(
        docs_df, read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    )


def load_default_bpe(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the byte-level BPE tokenizer with its 50,256-token vocabulary."""
    return ByteBpe(
        read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled sample, about the size of the corpus, that follows the target weights."""
    return mix_sources(
        read_corpus_table(spark, data_dir), SOURCE_WEIGHTS, OTHER_SOURCE_WEIGHT
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the lowest id that has the same whitespace-normalized text."""
    return HashIndex.build(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).groups()


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the lowest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def minhash_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's 1,024-bit MinHash fingerprint for similarity estimation."""
    fingerprints_df = OnePermutationMinHash().with_fingerprints(
        read_corpus_table(spark, data_dir)
    )
    return fingerprints_df.select("doc_id", "fingerprint")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out for model evaluation."""
    docs_df = read_corpus_table(spark, data_dir)
    scored_df = fit_default_toxicity_model(spark, docs_df, data_dir).score(docs_df)
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def token_store(
    spark: SparkSession, data_dir: str, folder: str, tokenizer_dir: str | None = None
) -> TokenStore:
    """Write each document's word BPE ids to compressed binary files with an index."""
    return TokenStore.write(
        read_corpus_table(spark, data_dir),
        folder,
        get_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        END_OF_DOCUMENT_ID,
        word_by_word=True,
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, then read back each document's offset, token count and checksum."""
    store = token_store(
        spark, data_dir, new_scratch_path(spark, "tokens"), tokenizer_dir
    )
    return store.read().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def byte_bpe_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE ids, packed as 32-bit integers."""
    encoded_df = load_default_bpe(tokenizer_dir).encode(
        read_corpus_table(spark, data_dir)
    )
    return encoded_df.select("doc_id", "n_tokens", "token_ids")


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE ids and of the decoded bytes."""
    encoded_df = load_default_bpe(tokenizer_dir).round_trip(
        read_corpus_table(spark, data_dir)
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document, with the span and coverage of each match."""
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id", "licenses", "matches"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count words, WordPiece tokens and unknown words per document (32,000-piece vocabulary)."""
    vocabulary = read_word_pieces(
        get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return count_tokens(read_corpus_table(spark, data_dir), vocabulary).select(
        "doc_id", *COUNT_COLUMNS
    )
