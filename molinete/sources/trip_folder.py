"""Read trip deliveries from plain or compressed CSV files on a file system.

All files follow the same code path, regardless of size. A task decompresses each file as a stream
into chunks, each parsed as a separate delivery. A file is accepted only if all its chunks are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molinete.errors import opening
from molinete.frames import repartition_across_cores
from molinete.lookups import Lookup
from molinete.scratch import checkpoint
from molinete.session import add_package_to_worker_path, overridden
from molinete.sources import trip_files, unpacking
from molinete.sources.csv_dialect import UTF8
from molinete.sources.status import OK, STATUS, is_ok
from molinete.sources.trip_files import EXTRA_NAMES, Delivery
from molinete.warehouse.folder import Folder

CHUNK_SIZE_CHARS = 2**20

# Spark's default file open cost of 4 MB would start a task for every 32 small deliveries.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "64k"}
_CHUNK_SCHEMA = pa.schema(
    {"file_name": pa.string(), "file_encoding": pa.string(), "content": pa.binary()}
)

# A file takes the first status in this order that any of its chunks has.
_STATUS_PRECEDENCE = (
    "bad_archive",
    "bad_header",
    "bad_quote",
    "long_row",
    "bad_quantity",
    OK,
    "empty",
)


def read_folder(
    spark: SparkSession, path: str, piece_size: int = CHUNK_SIZE_CHARS
) -> Delivery:
    """Read a file, a folder or a glob, decompressing files that end in .gz, .bz2 or .xz.

    Adds two statuses to those of `trip_files.validate`: 'bad_archive', and 'hidden' for files in
    the folder whose names start with '_' or '.', which are skipped by convention.
    The last column of each record is `source_file`. Spark limits files to 2 GB on disk; there is
    no limit on their decompressed size.
    """
    with opening(path):
        files = spark.read.format("binaryFile").load(path)
    with overridden(spark, _SMALL_FILES_CONF):
        lines, chunk_summaries = trip_files.stage_lines(
            _split_into_chunks(files, piece_size)
        )
    status = F.when(F.col("file_encoding").isNull(), "bad_archive").otherwise(
        F.col(STATUS)
    )
    scanned_files = checkpoint(
        chunk_summaries.groupBy("file_name", F.col("file_encoding").alias("encoding"))
        .agg(
            F.min_by(
                status, F.array_position(F.lit(list(_STATUS_PRECEDENCE)), status)
            ).alias(STATUS),
            F.sum("n_records").alias("n_records"),
            F.max(EXTRA_NAMES).alias(EXTRA_NAMES),
        )
        .withColumn("n_records", F.when(is_ok(), F.col("n_records")).otherwise(0))
    )
    rejected_files = Lookup.of(
        scanned_files.filter(~is_ok()).select("file_name")
    ).for_join()
    records = lines.join(rejected_files, "file_name", "left_anti")
    skipped_files = _list_files_with_default_status(files, path).join(
        scanned_files, "file_name", "left_anti"
    )
    file_statuses = scanned_files.drop(EXTRA_NAMES).union(skipped_files)
    return Delivery(
        file_statuses,
        trip_files.with_extra_columns(records, scanned_files, source="file_name"),
    )


def _split_into_chunks(files: DataFrame, chunk_size: int) -> DataFrame:
    """Split files into chunks, repartitioning if too few files would leave most cores idle."""

    def generate_chunk_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for batch in batches:
            for file_name, content in zip(batch["path"].to_pylist(), batch["content"]):
                for encoding, chunk in unpacking.read_chunks(
                    file_name, content.as_py(), chunk_size
                ):
                    buffer.append((file_name, encoding, chunk))
                    n_bytes += len(file_name) + len(chunk or b"")
                    if n_bytes >= chunk_size:
                        yield pa.record_batch(list(zip(*buffer)), _CHUNK_SCHEMA)
                        buffer, n_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), _CHUNK_SCHEMA)

    add_package_to_worker_path(files.sparkSession)
    schema = "file_name string, file_encoding string, content binary"
    chunks = files.select("path", "content").mapInArrow(generate_chunk_batches, schema)
    has_few_partitions = (
        2 * files.rdd.getNumPartitions()
        <= files.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_across_cores(chunks, "content") if has_few_partitions else chunks


def _list_files_with_default_status(files: DataFrame, path: str) -> DataFrame:
    """List every file with the status to report if Spark's scan skips it."""
    folder = Folder(files.sparkSession, path)
    input_paths = [
        unquote(uri).replace(":///", ":/", 1) for uri in _iter_input_files(files)
    ]
    hidden_paths = folder.paths("[_.]*")
    file_names = pa.table(
        {"file_name": pa.array([*input_paths, *hidden_paths], pa.string())}
    )
    is_hidden = F.col("file_name").rlike("/[_.][^/]*$")
    return files.sparkSession.createDataFrame(file_names).select(
        "file_name",
        F.when(~is_hidden, UTF8),
        F.when(is_hidden, "hidden").otherwise("empty"),
        F.lit(0).cast("bigint"),
    )


def _iter_input_files(files: DataFrame) -> Iterator[str]:
    """Return the same paths as `files.inputFiles()` without a JVM round trip per file."""
    string_utils = getattr(
        files.sparkSession._jvm, "org.apache.hadoop.util.StringUtils"
    )
    return filter(None, string_utils.join("\n", files._jdf.inputFiles()).split("\n"))
