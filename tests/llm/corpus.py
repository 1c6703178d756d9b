"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ("ta", "mor", "vi", "len", "su", "ka", "dri", "po", "é", "ñu", "gal", "ne")
COMMON_WORDS = ("the", "of", "and", "to", "in", "a")

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "É é x 😀 \x00 ſ K",
    "word " * 30_000,
    "x" * 70_000,
)


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split()
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = "".join(rng.choices(SYLLABLES, k=5))
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names might collide with an operator's internal columns."""
    return df.withColumns({name: F.lit(f"own {name}") for name in names})


def add_case_and_punctuation_noise(text: str) -> str:
    return "!! ".join(text.upper().split())


def format_spans(spans: Iterable[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(query).to_arrow_table()
