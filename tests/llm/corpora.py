"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.helpers import collect_sorted_rows

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key row spans size start version count block n_words a.b".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "\ufeffnul\x00byte and\xa0no-break\u2003space 😀 İstanbul STRASSE",
    "  lead and trail\r\n\x0b",
    "x" * 30_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def create_documents_df(
    spark, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), schema).coalesce(3)
    )


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    expected = connection.sql(query)
    assert result.columns == expected.columns
    assert collect_sorted_rows(result) == sorted(expected.fetchall(), key=repr)
