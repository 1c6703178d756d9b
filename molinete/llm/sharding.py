"""Assign rows to shards using Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards take turns
claiming their next free slot (Eisenbud et al., "Maglev", 2016). Equally weighted shards are
balanced to within one slot, and adding or removing a shard reassigns few other rows. Assigning a
row takes one hash and one broadcast table lookup, with no shuffle.

Rows with equal keys, including duplicate rows, go to the same shard. Nulls and strings of any
length are valid keys. Ties in turn order are broken by shard ID. Other columns are preserved
regardless of name, and empty input produces empty output.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molinete.llm.tasks import ROW

SHARD = "shard"

SLOTS_PER_SHARD = 100
DEFAULT_SLOTS = 65_537
# Limits the size of the broadcast table, which stores two integers per slot.
MAX_SLOTS = 2**21


@dataclass(frozen=True, eq=False)
class ShardTable:
    """A lookup table mapping each slot to a shard ID."""

    owners: np.ndarray

    @classmethod
    def of(
        cls, shards: Sequence[int] | Mapping[int, float], n_slots: int = 0
    ) -> ShardTable:
        """Build a table from shard IDs or an ID-to-weight mapping. Higher weights get more slots.

        By default the table has at least 100 slots per shard. `n_slots` must be prime, and
        assignments are stable across shard changes only if it stays the same.
        """
        weights = (
            dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
        )
        n_slots = n_slots or next_prime(
            max(DEFAULT_SLOTS, SLOTS_PER_SHARD * len(weights))
        )
        if (
            not weights
            or min(weights) < 0
            or not all(weight > 0 for weight in weights.values())
        ):
            raise ValueError("need shards with numbers from 0 and weights above 0")
        if not len(weights) <= n_slots <= MAX_SLOTS or next_prime(n_slots) != n_slots:
            raise ValueError(
                f"need a prime number of slots from {len(weights)} to {MAX_SLOTS}"
            )
        permutations = {shard: _slot_permutation(shard, n_slots) for shard in weights}
        heap = sorted((1 / weight, shard, 1) for shard, weight in weights.items())
        shard_ids = [-1] * n_slots
        for _ in range(n_slots):
            _, shard, turn = heap[0]
            shard_ids[
                next(slot for slot in permutations[shard] if shard_ids[slot] < 0)
            ] = shard
            heapq.heapreplace(heap, ((turn + 1) / weights[shard], shard, turn + 1))
        return cls(np.array(shard_ids, np.int32))

    def slot(self, keys: Sequence[str]) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(len(self.owners))).cast("int")

    def assign(
        self, df: DataFrame, keys: Sequence[str], shard_col: str = SHARD
    ) -> DataFrame:
        """Add each row's shard ID as `shard_col`, replacing any existing column of that name."""
        slots = pa.table(
            {"slot": np.arange(len(self.owners), dtype=np.int32), SHARD: self.owners}
        )
        lookup_df = F.broadcast(df.sparkSession.createDataFrame(slots))
        keyed_df = df.select(F.struct("*").alias(ROW), self.slot(keys).alias("slot"))
        row_with_shard = F.col(ROW).withField(shard_col, F.col(SHARD)).alias(ROW)
        return (
            keyed_df.join(lookup_df, "slot").select(row_with_shard).select(f"{ROW}.*")
        )

    def write(
        self,
        df: DataFrame,
        keys: Sequence[str],
        output_dir: str,
        shard_col: str = SHARD,
    ) -> None:
        """Write shard-partitioned Parquet to a new directory. Large shards span multiple files."""
        sharded_df = self.assign(df, keys, shard_col).hint("rebalance", shard_col)
        sharded_df.write.partitionBy(shard_col).parquet(output_dir)

    def moves_to(
        self, target: ShardTable, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return the keys, `from_shard` and `to_shard` of rows that `target` would reassign."""
        shards_df = target.assign(
            self.assign(df.select(*keys), keys, "from_shard"), keys, "to_shard"
        )
        return shards_df.filter(F.col("from_shard") != F.col("to_shard"))


def next_prime(minimum: int) -> int:
    candidate = max(minimum, 2)
    while any(
        candidate % divisor == 0 for divisor in range(2, math.isqrt(candidate) + 1)
    ):
        candidate += 1
    return candidate


def _slot_permutation(shard: int, n_slots: int) -> Iterator[int]:
    """Yield slots by double hashing the shard ID. With a prime size, any stride visits them all."""
    offset, stride = (
        xxhash.xxh64_intdigest(str(shard).encode(), seed) for seed in (1, 2)
    )
    slot = offset % n_slots
    stride = stride % (n_slots - 1) + 1
    while True:
        yield slot
        slot = (slot + stride) % n_slots
