"""Running NumPy and Arrow code over the partitions of a DataFrame, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from molinete.session import add_package_to_worker_path

DOC_ID = "doc_id"
TEXT = "text"
ROW = "row"

CHUNK_BYTES = 2**20
_BYTES_PER_ROW = 64

Columns = Sequence[Any]
Batches = Iterable[pa.RecordBatch]


def sanitize_text(column: str = TEXT) -> Column:
    """A text column as all operators read it: null is empty, and invalid UTF-8 is U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Only `doc_id` and `text`, so that no other column can clash with a working name."""
    return docs.select(F.col(DOC_ID).cast("bigint"), sanitize_text())


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Each row as the struct `row`, where no name of it can clash, beside its `text`."""
    return docs.select(F.struct("*").alias(ROW), sanitize_text())


def unwrap_rows(rows: DataFrame) -> DataFrame:
    return rows.select(f"{ROW}.*")


def map_batches(
    rows: DataFrame,
    function: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """`mapInArrow` for a function that yields columns as arrays or lists, in schema order."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in function(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        release_memory()

    add_package_to_worker_path(rows.sparkSession)
    return rows.mapInArrow(run, struct)


def release_memory() -> None:
    """Hand freed memory back. A reused process would otherwise keep the peaks of all its jobs."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def compute_text_features(
    rows: DataFrame,
    function: Callable[[pa.Array], Columns],
    fields: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace `text` by the `fields` that a function computes from it. Nothing is shuffled."""
    kept = [
        StructField(field.name, field.dataType)
        for field in rows.schema
        if field.name != TEXT
    ]

    def describe(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, TEXT, chunk_bytes):
            yield [*chunk.drop_columns(TEXT).columns, *function(chunk[TEXT])]

    return map_batches(rows, describe, StructType([*kept, *StructType.fromDDL(fields)]))


def iter_chunks(
    batches: Batches, column: str, n_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices that hold about `n_bytes` of a column. No value is cut, however long it is."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        filled = np.cumsum(sizes.astype(np.int64) + _BYTES_PER_ROW) // n_bytes
        cuts = np.flatnonzero(np.diff(filled)) + 1
        for start, stop in pairwise([0, *cuts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def groups(batches: Batches, keys: Sequence[str]) -> Iterator[tuple[tuple, Batches]]:
    """The runs of equal integer keys in a sorted partition, each as a stream of slices."""

    def slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            values = np.column_stack([batch[key].to_numpy() for key in keys])
            cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
            for start, stop in pairwise([0, *cuts, batch.num_rows]):
                yield tuple(values[start].tolist()), batch.slice(start, stop - start)

    for key, run in groupby(slices(), itemgetter(0)):
        yield key, map(itemgetter(1), run)


def build_list_array(bounds: np.ndarray, values: Any) -> pa.Array:
    """A list column whose row `i` is `values[bounds[i]:bounds[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
