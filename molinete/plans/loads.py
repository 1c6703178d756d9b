"""Plans that run each warehouse job against an empty warehouse and return the stored result."""

from __future__ import annotations

import logging
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molinete.columns import (
    DAY,
    FACT_COLUMNS,
    N_ROWS,
    PASSENGERS,
    PRECIPITATION,
    PROVINCE,
    QUANTITY,
    RECEIVED_AT,
    TEMP_MAX,
    TRIP_COLUMNS,
    WEATHER_COLUMNS,
)
from molinete.errors import LoadRejectedError
from molinete.jobs import fact_load, serving
from molinete.jobs.fact_load import BATCH_MONTH, LoadOptions
from molinete.jobs.revisions import build_line_days, merge_revisions
from molinete.jobs.weather import backfill, build_local_weather_fact
from molinete.lookups import Lookup
from molinete.operators import demand, quality, revisions
from molinete.operators.cleaning import (
    CleaningOptions,
    clean_and_count,
    filter_earliest_days,
)
from molinete.operators.enrichment import with_required_weather
from molinete.operators.ranking import RANKING, top_k
from molinete.operators.serving import serve_raw
from molinete.period import Period
from molinete.plans.inputs import (
    WEATHER_YEAR,
    Inputs,
    empty_input_allowed,
    read_or_empty,
)
from molinete.sources import trip_files, weather_documents
from molinete.warehouse import LoadMode, Table, Warehouse, schemas

log = logging.getLogger(__name__)

FIRST_WEEK = Period(date(2025, 1, 1), date(2025, 1, 7))
SECOND_HALF_START = date(2025, 7, 1)
LATE_ARRIVALS_FROM = date(2025, 12, 1)
RETENTION_CUTOFF = date(2025, 4, 15)
MONTHS_BEFORE_RESTART = 3
PREVIEW_ROWS = 5


def etl_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table from raw CSV files and raw weather responses."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    with empty_input_allowed():
        fact_load.load_deliveries(
            trip_files.read_delivery(inputs.trip_files()),
            inputs.weather_responses(),
            inputs.weather_sites(),
            warehouse,
            options=LoadOptions(WEATHER_YEAR),
        )
    return read_or_empty(warehouse.fact, schemas.FACT)


def fact_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table from previously extracted trips and weather documents."""
    return read_or_empty(
        _build_warehouse_with_fact(Inputs(spark, data_dir)).fact, schemas.FACT
    )


def etl_province_load(
    spark: SparkSession,
    data_dir: str,
    province: str | None = "BUENOS AIRES",
    weather_period: Period = FIRST_WEEK,
) -> DataFrame:
    """Build fact rows for one province, by default Buenos Aires with the first week's weather."""
    inputs = Inputs(spark, data_dir)
    options = LoadOptions(weather_period, CleaningOptions(province))
    cleaned_trips, counts = clean_and_count(inputs.trips(), options.cleaning)
    log.info(
        "the province filter dropped %d of %d trips", counts.other_province, counts.read
    )
    return with_required_weather(
        cleaned_trips, options.usable_weather(inputs.central_days())
    ).select(*FACT_COLUMNS)


def fact_load_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six loads across the fail, append and replace modes, reporting table size after each."""
    inputs = Inputs(spark, data_dir)
    target = Warehouse.scratch(spark).fact
    rows = fact_load.build_fact_rows(inputs.trips(), inputs.central_days()).select(
        *FACT_COLUMNS
    )
    first_half = rows.filter(F.col(DAY) < SECOND_HALF_START)
    second_half = rows.filter(F.col(DAY) >= SECOND_HALF_START)
    loads = [
        (LoadMode.FAIL, first_half),
        (LoadMode.FAIL, second_half),
        (LoadMode.APPEND, second_half),
        (LoadMode.APPEND, second_half),
        (LoadMode.REPLACE, rows.filter(F.lit(False))),
        (LoadMode.REPLACE, second_half),
    ]
    results = [
        _attempt_load(load_no, target, *load)
        for load_no, load in enumerate(loads, start=1)
    ]
    return reduce(DataFrame.unionByName, results)


def _attempt_load(
    number: int, target: Table, mode: LoadMode, rows: DataFrame
) -> DataFrame:
    """Attempt a load and return its outcome with the totals of the resulting table version."""
    try:
        succeeded = target.load(rows, mode) > 0
    except LoadRejectedError as exc:
        log.info("load %d refused: %s", number, exc)
        succeeded = False
    return read_or_empty(target, schemas.FACT).agg(
        F.lit(number).alias("load_no"),
        F.lit(mode.value).alias("load_mode"),
        F.lit(succeeded).alias("succeeded"),
        F.count("*").alias(N_ROWS),
        F.coalesce(F.sum(QUANTITY), F.lit(0)).alias(PASSENGERS),
    )


def etl_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and passengers at each ETL stage to show how much cleaning drops."""
    inputs = Inputs(spark, data_dir)
    hourly_weather = weather_documents.explode_hours(
        weather_documents.validate(inputs.weather_docs())
    )
    return quality.compute_stage_volumes(inputs.trips(), hourly_weather)


def fact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five fact rows in a deterministic order, independent of storage layout."""
    inputs = Inputs(spark, data_dir)
    candidates = filter_earliest_days(inputs.trips(), PREVIEW_ROWS)
    rows = fact_load.build_fact_rows(candidates, inputs.central_days())
    nulls_last_keys = [
        key for name in TRIP_COLUMNS for key in (F.isnull(name), F.col(name))
    ]
    preview = top_k(rows, nulls_last_keys, PREVIEW_ROWS)
    return preview.select(F.col(RANKING).alias("row_no"), *FACT_COLUMNS)


def serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table from the fact table: drop boats, normalize names, add weekdays."""
    warehouse = _build_warehouse_with_fact(Inputs(spark, data_dir))
    with empty_input_allowed():
        serving.build_serving(warehouse)
    return read_or_empty(warehouse.serving, schemas.SERVING)


def serving_table_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return serving table totals by day and province after each of four fact table changes.

    The changes are an initial load, an append of late-arriving records, a weather backfill and
    an overwrite. A month whose files are unchanged across snapshots is read and aggregated once.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    fact = warehouse.fact
    target = warehouse.serving
    weather_days = inputs.central_days()
    is_on_time = F.col(RECEIVED_AT) < F.lit(str(LATE_ARRIVALS_FROM)).cast(
        "timestamp_ntz"
    )
    append_options = LoadOptions(mode=LoadMode.APPEND)
    changes = [
        lambda: fact_load.load_fact(
            inputs.trips().filter(is_on_time), weather_days, fact
        ),
        lambda: fact_load.load_fact(
            inputs.trips().filter(~is_on_time), weather_days, fact, append_options
        ),
        lambda: backfill(fact, inputs.central_site_days()),
        lambda: fact.load(fact.read(Period(RETENTION_CUTOFF, date.max))),
    ]
    snapshots, changed_month_filters = [], {}
    for change_no, apply_change in enumerate(changes, start=1):
        previous_version = target.version()
        with empty_input_allowed():
            apply_change()
            serving.sync_serving(fact, target)
        changed_month_filters[change_no] = target.changed_since(previous_version)
        rows = demand.from_records(read_or_empty(target, schemas.SERVING))
        snapshots.append(
            rows.filter(changed_month_filters[change_no]).withColumn(
                "change_no", F.lit(change_no)
            )
        )
    keys = ("change_no", DAY, PROVINCE)
    weather_columns = (PRECIPITATION, TEMP_MAX)
    totals = demand.aggregate_totals(
        reduce(DataFrame.union, snapshots), *keys, *weather_columns
    )
    return _forward_fill_until_next_change(totals, changed_month_filters).select(
        *keys, N_ROWS, PASSENGERS, *weather_columns
    )


def _forward_fill_until_next_change(
    sums: DataFrame, changed_month_filters: dict[int, Column]
) -> DataFrame:
    """Forward-fill each row across later changes until one of them modifies its month."""
    row_change_no = F.col("change_no")
    upper_bounds = [
        F.when((row_change_no < change_no) & is_changed, change_no - 1)
        for change_no, is_changed in changed_month_filters.items()
    ]
    valid_through = F.least(*upper_bounds, F.lit(max(changed_month_filters)))
    return sums.withColumn(
        "change_no", F.explode(F.sequence(row_change_no, valid_through))
    )


def daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart, which serves every KPI, chart and filter without scanning records."""
    inputs = Inputs(spark, data_dir)
    target = Warehouse.scratch(spark).mart
    conditions = Lookup.of(inputs.conditions()).for_join()
    enriched_demand = inputs.fine_demand(*serving.MART_KEY).join(
        conditions, DAY, "left"
    )
    with empty_input_allowed():
        serving.build_mart(enriched_demand, inputs.coarse_demand(DAY), target)
    return read_or_empty(target, schemas.MART)


def fact_local_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich serving records with their municipality's weather, falling back to central weather."""
    inputs = Inputs(spark, data_dir)
    target = Warehouse.scratch(spark).local_weather_fact
    with empty_input_allowed():
        build_local_weather_fact(
            serve_raw(inputs.trips()),
            inputs.weather_sites(),
            inputs.site_days(),
            inputs.central_days(),
            target,
        )
    return read_or_empty(target, schemas.LOCAL_WEATHER_FACT)


def fact_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table incrementally by arrival month: a limited run, then one with no limit."""
    inputs = Inputs(spark, data_dir)
    target = Warehouse.scratch(spark).fact
    trips = inputs.trips_as_stored()
    weather_days = inputs.central_days()
    with empty_input_allowed():
        for month_limit in (MONTHS_BEFORE_RESTART, None):
            fact_load.append_new_months(
                trips, weather_days, target, date.max, month_limit
            )
    return read_or_empty(target, f"{schemas.FACT}, {BATCH_MONTH} date")


def fact_weather_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing weather from archive responses and return the fact table's daily totals."""
    inputs = Inputs(spark, data_dir)
    fact = _build_warehouse_with_fact(inputs).fact
    backfilled_days = (
        backfill(fact, inputs.central_site_days())
        if fact.exists()
        else read_or_empty(fact, f"{DAY} date")
    )
    daily_totals = demand.aggregate_totals(
        demand.from_records(read_or_empty(fact, schemas.FACT)), DAY, *WEATHER_COLUMNS
    )
    return (
        daily_totals.join(
            backfilled_days.withColumn("filled", F.lit(True)), DAY, "left"
        )
        .fillna({"filled": False})
        .select(DAY, N_ROWS, PASSENGERS, *WEATHER_COLUMNS, "filled")
    )


def line_days_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert published revisions and return the current passenger count per line and day."""
    inputs = Inputs(spark, data_dir)
    target = Warehouse.scratch(spark).line_days
    with empty_input_allowed():
        build_line_days(inputs.trips(), target)
    merge_revisions(inputs.trip_revisions(), target)
    return revisions.resolve_current_counts(target.read())


def _build_warehouse_with_fact(inputs: Inputs) -> Warehouse:
    warehouse = Warehouse.scratch(inputs.spark)
    with empty_input_allowed():
        fact_load.load_fact(
            inputs.trips_as_stored(), inputs.central_days(), warehouse.fact
        )
    return warehouse
