"""Join helpers that decide whether to broadcast a lookup table from its measured size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molinete.scratch import checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.molinete.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_BYTES_PER_ROW = 48
_BYTES_PER_VALUE = 8
_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with its row count and estimated size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        checkpointed_df, metrics = checkpoint_with_metrics(
            df, n=F.count("*"), n_bytes=F.sum(estimate_row_bytes(df))
        )
        return cls(checkpointed_df, metrics["n"], metrics["n_bytes"] or 0)

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is within the broadcast limit.

        Otherwise the join shuffles and splits skewed keys.
        """
        can_broadcast = fits_broadcast(self.rows.sparkSession, self.n_bytes)
        return F.broadcast(self.rows) if can_broadcast else self.rows


def split_by_keys(
    df: DataFrame, changes: DataFrame, n_changes: int, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may appear in `changes` and rows whose key does not.

    A small update to a large table then only needs to shuffle the first DataFrame. Only key hashes
    are broadcast; if even those exceed the limit, all rows are returned in the first DataFrame.
    """
    if not fits_broadcast(
        df.sparkSession, n_changes * (_BYTES_PER_ROW + _BYTES_PER_VALUE)
    ):
        return df, df.filter(F.lit(False))
    key_hashes = F.broadcast(changes.select(F.xxhash64(*keys).alias("_hash")))
    hash_matches = F.xxhash64(*keys) == F.col("_hash")
    return df.join(key_hashes, hash_matches, "left_semi"), df.join(
        key_hashes, hash_matches, "left_anti"
    )


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    return n_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in a join hash table. Complex types are measured as strings."""
    fixed_bytes = F.lit(_BYTES_PER_ROW + _BYTES_PER_VALUE * len(df.columns)).cast(
        "bigint"
    )
    string_columns = [
        F.col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype.startswith(_VARIABLE_WIDTH_TYPES)
    ]
    return sum(
        (F.coalesce(F.octet_length(column), F.lit(0)) for column in string_columns),
        fixed_bytes,
    )
