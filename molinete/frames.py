"""DataFrame helpers for query plan control, column naming and repartitioning."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns`, but evaluate each expression once per row, at this point in the plan.

    The optimizer inlines a plain projection into every filter and lambda that references it, and
    pushes those filters below aggregations. A document would then be parsed repeatedly, and a rule
    meant for a few aggregated rows would run on every input record. Wrapping the expressions in a
    generator prevents this inlining.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    temp_col = unique_column_name(rows, "_computed")
    exploded = rows.withColumn(temp_col, F.explode(F.array(values)))
    return exploded.withColumns({name: F.col(temp_col)[name] for name in columns}).drop(
        temp_col
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that collides with no existing column, ignoring case."""
    existing_names = {column.upper() for column in rows.columns}
    while name.upper() in existing_names:
        name += "_"
    return name


def rename_conflicting_columns(rows: DataFrame, *reserved: str) -> DataFrame:
    """Rename input columns that conflict with `reserved`, using `resolve_input_column_name`."""
    return rows.toDF(
        *[resolve_input_column_name(name, *reserved) for name in rows.columns]
    )


def resolve_input_column_name(name: str, *reserved: str) -> str:
    """Return `<name>_input` if `name` conflicts with a reserved name, otherwise `name`.

    A reserved name already suffixed with `_input` gets the suffix again. The result therefore never
    depends on the other input columns and is stable across streaming micro-batches.
    """
    conflict = re.fullmatch(f"(?:{'|'.join(reserved)})(?:_input)*", name, re.IGNORECASE)
    return f"{name}_input" if conflict else name


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, where Spark would use too few tasks for the small input."""
    return rows.repartition(_default_parallelism(rows), *keys)


def repartition_if_few_splits(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a document scan across all cores if its splits would use at most half of them.

    Documents compress well and are slow to parse, so a few splits can be expensive to process. A
    scan that already has enough partitions is not shuffled.
    """
    return (
        repartition_across_cores(scan, key)
        if 2 * scan.rdd.getNumPartitions() <= _default_parallelism(scan)
        else scan
    )


def _default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).filter(F.lit(False))
