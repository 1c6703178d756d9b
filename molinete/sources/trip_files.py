"""Parsing and validation of trip files stored one per row in a binary `content` column.

Each file is parsed independently with its own encoding and header, within the scan task and
without a shuffle. All columns except `content` pass through as metadata identifying the file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molinete.columns import QUANTITY, RAW_TRIP_COLUMNS, SOURCE_FILE
from molinete.frames import with_columns_evaluated_once, resolve_input_column_name
from molinete.scratch import checkpoint, stage
from molinete.sources import csv_dialect as dialect
from molinete.sources.csv_dialect import EXTRAS
from molinete.sources.status import STATUS, is_ok

VALIDATION_COLUMNS = ("encoding", STATUS, "n_records")
EXTRA_NAMES = "extra_names"


@dataclass(frozen=True)
class Delivery:
    """Validation results and parsed records for a set of trip files."""

    verdicts: DataFrame
    """One row per file: its metadata columns, `encoding`, `status` and `n_records`."""

    records: DataFrame
    """One row per data line of the valid files: the nine trip columns, then any extra columns."""

    def rejected(self) -> DataFrame:
        return self.verdicts.filter(~is_ok())


def validate(files: DataFrame) -> DataFrame:
    """Validate each file and return one row per file with `encoding`, `status` and `n_records`.

    The status is 'ok' or the first error found: 'missing', 'empty', 'bad_header', 'bad_quote',
    'long_row' or 'bad_quantity'. Short lines, bad dates and absent optional columns are allowed.
    """
    return _parse(files).select(*_get_metadata_columns(files), *VALIDATION_COLUMNS)


def read_records(files: DataFrame) -> DataFrame:
    """Return one raw record per data line of each valid file, numbered by `record_no`."""
    lines = _explode_lines(_parse(files), _get_metadata_columns(files))
    return lines.filter(F.col("record_no").isNotNull()).drop(EXTRAS)


def read_delivery(files: DataFrame) -> Delivery:
    """Return validation results and records, including extra columns, in one pass over the files."""
    lines, file_summaries = stage_lines(files)
    file_summaries = checkpoint(file_summaries)
    return Delivery(
        file_summaries.drop(EXTRA_NAMES), with_extra_columns(lines, file_summaries)
    )


def stage_lines(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stage the data lines of valid files and return them along with one summary row per file.

    Each summary holds the file's validation result and lists its extra columns in `extra_names`.
    """
    summary_columns = [*_get_metadata_columns(files), *VALIDATION_COLUMNS]
    staged = stage(_explode_lines(_parse(files), summary_columns))
    first_lines = staged.filter(F.col("record_no").isNull() | (F.col("record_no") == 1))
    return staged.filter(is_ok()), first_lines.select(
        *summary_columns, F.col(EXTRAS)["name"].alias(EXTRA_NAMES)
    )


def with_extra_columns(
    lines: DataFrame, file_summaries: DataFrame, source: str | None = None
) -> DataFrame:
    """Select the nine trip columns, then every extra column found in a valid file, as strings.

    If `source` is given, that column is appended as `source_file`.
    """
    extra_name_rows = (
        file_summaries.filter(is_ok())
        .select(F.explode(EXTRA_NAMES))
        .distinct()
        .collect()
    )
    extra_names = sorted(name for (name,) in extra_name_rows)
    source_columns = [F.col(source).alias(SOURCE_FILE)] if source else []
    records = (
        with_columns_evaluated_once(lines, by_name=F.map_from_entries(EXTRAS))
        if extra_names
        else lines
    )
    reserved_names = (*RAW_TRIP_COLUMNS, SOURCE_FILE)
    extra_columns = [
        F.col("by_name")[name].alias(resolve_input_column_name(name, *reserved_names))
        for name in extra_names
    ]
    return records.select(*RAW_TRIP_COLUMNS, *extra_columns, *source_columns)


def _get_metadata_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name != "content"]


def _parse(files: DataFrame) -> DataFrame:
    """Add the validation columns, `header` and `body` (an array of fields for each data line)."""
    content, lines, header, body = map(F.col, ("content", "lines", "header", "body"))
    parsed = with_columns_evaluated_once(
        files, is_utf8=F.is_valid_utf8(content.cast("string"))
    )
    parsed = parsed.withColumn("encoding", dialect.detect_encoding(F.col("is_utf8")))
    text = dialect.decode(dialect.strip_byte_order_mark(content), F.col("encoding"))
    parsed = with_columns_evaluated_once(parsed, text=text)
    parsed = with_columns_evaluated_once(
        parsed, lines=dialect.split_lines(F.col("text"))
    )
    parsed = with_columns_evaluated_once(
        parsed,
        header=dialect.parse_header(F.get(lines, 0)),
        body=F.transform(F.slice(lines, 2, F.size(lines)), dialect.split_fields),
    )
    parsed = with_columns_evaluated_once(
        parsed, quantity_at=dialect.find_column_index(header, QUANTITY)
    )
    file_status = dialect.get_file_status(
        header,
        n_lines=F.size(body),
        open_quote=dialect.has_unclosed_quote(F.try_element_at(lines, F.lit(-1))),
        long_row=F.exists(body, lambda fields: F.size(fields) > F.size(header)),
        bad_quantity=F.exists(
            body,
            lambda fields: dialect.is_bad_quantity(
                dialect.get_field_value(fields, F.col("quantity_at"))
            ),
        ),
    )
    parsed = with_columns_evaluated_once(
        parsed, status=F.when(content.isNull(), "missing").otherwise(file_status)
    )
    return parsed.withColumn(
        "n_records", F.when(is_ok(), F.size(body)).otherwise(0).cast("bigint")
    )


def _explode_lines(parsed: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    """Explode to one row per data line. A rejected file yields one row with a null `record_no`."""
    with_layout = with_columns_evaluated_once(
        parsed, layout=F.when(is_ok(), dialect.build_column_layout(F.col("header")))
    )
    exploded_lines = F.posexplode_outer(F.when(is_ok(), F.col("body"))).alias(
        "line_no", "fields"
    )
    return with_layout.select(*passthrough_columns, "layout", exploded_lines).select(
        *passthrough_columns,
        (F.col("line_no") + 1).cast("bigint").alias("record_no"),
        *dialect.build_record_columns(F.col("fields"), F.col("layout")),
    )
