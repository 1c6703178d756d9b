"""Assertions on how partitioned writes are configured."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def written_without_sorting() -> Iterator[None]:
    """Assert that the block runs partitioned writes, each allowing an open writer per month."""
    writer_limits = []
    original_partition_by = DataFrameWriter.partitionBy

    def partition_by_spy(
        writer: DataFrameWriter, *partition_columns: str
    ) -> DataFrameWriter:
        if partition_columns:
            writer_limits.append(
                int(writer._spark.conf.get(CONCURRENT_WRITERS_SETTING))
            )
        return original_partition_by(writer, *partition_columns)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
        yield
    assert writer_limits and min(writer_limits) > 12
