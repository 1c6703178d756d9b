"""Fast approximate reports with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molinete.columns import (
    DAY,
    LINE_DAY_KEY,
    MODE,
    MONTH,
    OPERATOR,
    PROVINCE,
    QUANTITY,
)
from molinete.functions.days import month_start
from molinete.lookups import Lookup
from molinete.operators import demand, estimates
from molinete.operators.serving import exclude_boats, with_display_names
from molinete.plans.inputs import Inputs


def approx_active_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active operators and lines per province, by month and overall."""
    records = Inputs(spark, data_dir).fine_demand(*LINE_DAY_KEY, PROVINCE)
    return estimates.estimate_active_lines(
        records.withColumn(MONTH, month_start(F.col(DAY)))
    )


def approx_passenger_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of passengers per record on rainy and dry days for each mode."""
    inputs = Inputs(spark, data_dir)
    conditions = Lookup.of(inputs.conditions()).for_join()
    return estimates.estimate_passenger_quantiles(
        inputs.fine_demand(DAY, MODE), conditions
    )


def approx_heavy_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operators with at least 1% of all boardings, ignoring negative adjustments."""
    boardings = Inputs(spark, data_dir).trips().filter(F.col(QUANTITY) > 0)
    return estimates.find_heavy_hitter_operators(demand.coarse(boardings, OPERATOR))


def sampled_rain_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rain chart from a random sample stratified by mode and rainy or dry day."""
    inputs = Inputs(spark, data_dir)
    conditions = Lookup.of(inputs.conditions()).for_join()
    # Records have no ID and may be duplicated, so derive one from the file path and row index.
    row_id = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("place")
    records = demand.from_records(
        exclude_boats(inputs.trips().select(DAY, MODE, QUANTITY, row_id))
    )
    valid_records = with_display_names(records).filter(F.col(DAY).isNotNull())
    return estimates.sampled_rain_by_mode(valid_records, conditions, "place")
