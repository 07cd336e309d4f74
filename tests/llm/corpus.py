"""Small synthetic test corpora, including deliberate edge cases."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba be ca da el en fo ga hi in ju ka lo mi na or pe qua re sa té un ve wa yo zü".split()
# Column names that collide with those the operators create, plus one that needs quoting.
CLASHING_NAMES = (
    "row key lot copy rate slot page bucket content head first last identity fingerprint component "
    "component_id score predicted toxic host shard blocks token_ids n_tokens decoded matches "
    "licenses start file origin odd.name"
).split()


def prose(seed: int, words: int = 60) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in random_words
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = rng.choice(SYLLABLES)
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "One two",
    "one  two\n\nthree\tfour ",
    "no\xa0break em line\x85next\x1cfile",
    "İstanbul ΟΔΟΣ Straße é ́ 世界你好 🙂🙂 \x00﻿",
    "it's 3.14, isn't it?! <|endoftext|> ▁ <unk> ##s",
    "x" * 30_000,
    prose(0, 60_000),
]
# The edge-case texts, a duplicate row, an id with two texts, a negative id and two null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, prose(50))] * 2,
    (51, prose(51)),
    (51, prose(52)),
    (-7, prose(53)),
    (None, prose(53)),
    (None, prose(54)),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 2
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    schema = pa.struct([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_struct_array(pa.array(list(rows), schema))
    return spark.createDataFrame(table).repartition(num_partitions)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    extra_columns = (
        F.create_map(F.lit("own"), F.lit(1)).alias(name) for name in CLASHING_NAMES
    )
    return docs.select("*", *extra_columns)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
