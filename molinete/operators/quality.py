"""Data quality audits of raw trips, showing what cleaning masks, merges, defaults and drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molinete.columns import (
    DAY,
    JURISDICTION,
    LINE_DAY_KEY,
    LINE_KEY,
    MODE,
    MONTH,
    N_ROWS,
    OPERATOR,
    PASSENGERS,
    PROVINCE,
    PROVISIONAL,
    RECEIVED_AT,
    TRIP_DIMENSIONS,
)
from molinete.functions import names
from molinete.functions.days import is_day, month_start, parse_day
from molinete.functions.measures import percent_of
from molinete.functions.text import strip
from molinete.operators import demand
from molinete.operators.cleaning import CLEANING_RULES
from molinete.operators.ranking import GROUP_TOTAL, most_frequent, with_group_total
from molinete.operators.serving import compose_rule, with_display_names
from molinete.operators.skew import repartition_and_split_hot_keys
from molinete.scratch import checkpoint

# Source values for an unknown location. The serving layer gives these records a default location.
PLACEHOLDERS = {
    PROVINCE: ("Desconocida", "JN", "Sin Datos de Provincia"),
    JURISDICTION: ("Desconocida", "Sin Datos de Jurisdicción"),
}
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def count_name_variants(trips: DataFrame, column: str) -> DataFrame:
    """Return each distinct `raw_name` in a column with its display name and record count."""
    counts = trips.groupBy(F.col(column).alias("raw_name")).agg(
        F.count("*").alias(N_ROWS)
    )
    return counts.select(
        "raw_name", compose_rule(column)(F.col("raw_name")).alias(column), N_ROWS
    )


def count_place_variants(trips: DataFrame, column: str) -> DataFrame:
    """Count a location column's name variants and add the `clean_name` stored in the fact table."""
    clean_name = CLEANING_RULES[column](F.col("raw_name")).alias("clean_name")
    return count_name_variants(trips, column).select(
        "raw_name", clean_name, column, N_ROWS
    )


def count_operator_variants(trips: DataFrame) -> DataFrame:
    """Count operator name variants and add how many map to each display name."""
    variants = count_name_variants(trips, OPERATOR).withColumn("one", F.lit(1))
    return with_group_total(variants, "one", [OPERATOR]).select(
        "raw_name", OPERATOR, N_ROWS, F.col(GROUP_TOTAL).alias("n_spellings")
    )


def compute_stage_volumes(trips: DataFrame, hourly_weather: DataFrame) -> DataFrame:
    """Count records and passengers at each pipeline stage. Always returns one row per stage."""
    hours_per_day = hourly_weather.groupBy(DAY).agg(F.count("*").alias("n_hours"))
    trip_totals = (
        demand.aggregate_totals(
            demand.from_records(trips), DAY, names.is_boat(F.col(MODE)).alias("boat")
        )
        .withColumn(DAY, parse_day(F.col(DAY)))
        .join(hours_per_day, DAY, "left")
    )
    has_valid_date = F.col(DAY).isNotNull()
    is_boat = F.col("boat")
    stage_filters = {
        "read": F.lit(True),
        "bad_day": ~has_valid_date,
        "clean": has_valid_date,
        "no_weather": has_valid_date & F.col("n_hours").isNull(),
        "boats": has_valid_date & is_boat,
        "served": has_valid_date & ~is_boat,
    }
    trip_metrics = {
        stage: (_sum_where(condition, N_ROWS), _sum_where(condition, PASSENGERS))
        for stage, condition in stage_filters.items()
    }
    null_passengers = F.lit(None).cast("bigint")
    weather_metrics = {
        "weather_hours": (_sum_where(F.lit(True), "n_hours"), null_passengers),
        "weather_days": (F.count("n_hours"), null_passengers),
    }
    return _aggregate_stages(trip_totals, trip_metrics).unionByName(
        _aggregate_stages(hours_per_day, weather_metrics)
    )


def _sum_where(condition: Column, column: str) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))


def _aggregate_stages(
    df: DataFrame, stage_metrics: dict[str, tuple[Column, Column]]
) -> DataFrame:
    stage_structs = [
        F.struct(
            F.lit(stage).alias("stage"),
            n_rows.alias(N_ROWS),
            passengers.alias(PASSENGERS),
        )
        for stage, (n_rows, passengers) in stage_metrics.items()
    ]
    return df.agg(F.array(*stage_structs).alias("stages")).select(F.inline("stages"))


def profile_columns(trips: DataFrame) -> DataFrame:
    """Count null, blank, padded, garbled and distinct values per text column and arrival month.

    Rows are grouped by value first, so the checks run once per distinct value.
    """
    value = F.col("value")
    checks = {
        "n_null": value.isNull(),
        "n_blank": strip(value) == "",
        "n_padded": ~strip(value).isin(F.lit(""), value),
        "n_garbled": value.contains(names.GARBLED_LETTER)
        | value.contains(REPLACEMENT_CHARACTER),
    }
    return (
        trips.withColumn(MONTH, month_start(F.col(RECEIVED_AT)))
        .unpivot(MONTH, [*TRIP_DIMENSIONS, PROVISIONAL], "column_name", "value")
        .groupBy(MONTH, "column_name", "value")
        .count()
        .groupBy(MONTH, "column_name")
        .agg(
            F.sum("count").alias(N_ROWS),
            *[
                _sum_where(condition, "count").alias(metric)
                for metric, condition in checks.items()
            ],
            F.count(value).alias("n_distinct"),
        )
    )


def unreadable_days(trips: DataFrame) -> DataFrame:
    """Summarize records dropped for unparseable dates by pattern (`shape`), such as '9999-99-99'.

    A frequent pattern indicates which additional date format would recover those records.
    """
    raw_date = F.col(DAY)
    pattern = F.regexp_replace(F.regexp_replace(raw_date, r"\p{L}+", "a"), r"\d", "9")
    return (
        demand.from_records(trips.filter(~is_day(raw_date)))
        .groupBy(pattern.alias("shape"))
        .agg(*demand.sums(), F.min(raw_date).alias("example"))
        .select("shape", N_ROWS, PASSENGERS, "example")
    )


def find_duplicate_reports(records: DataFrame) -> DataFrame:
    """Find line-days with multiple records, and the `surplus` passengers from duplicate counts.

    Expects one demand row per record. Most line-day keys are unique, so a sort-based window count
    filters them out first to keep the aggregation state small.
    """
    non_skewed, skewed = repartition_and_split_hot_keys(
        records.select(*LINE_DAY_KEY, PASSENGERS), LINE_DAY_KEY
    )
    n_records = F.count("*").over(Window.partitionBy(*LINE_DAY_KEY))
    duplicates = non_skewed.withColumn(N_ROWS, n_records).filter(F.col(N_ROWS) > 1)
    return _aggregate_duplicates(duplicates).unionByName(_aggregate_duplicates(skewed))


def _aggregate_duplicates(records: DataFrame) -> DataFrame:
    passengers = F.col(PASSENGERS)
    occurrences = F.col("count")
    return (
        records.groupBy(*LINE_DAY_KEY, PASSENGERS)
        .count()
        .groupBy(*LINE_DAY_KEY)
        .agg(
            F.sum(occurrences).alias(N_ROWS),
            F.count("*").alias("n_amounts"),
            F.sum(passengers * occurrences).alias(PASSENGERS),
            F.sum(passengers * (occurrences - 1)).alias("surplus"),
        )
        .filter(F.col(N_ROWS) > 1)
    )


def summarize_defaulted_places(trips: DataFrame) -> DataFrame:
    """Summarize records that receive a default location, by column, operator and mode."""
    flagged_cols = [F.when(_is_placeholder(column), column) for column in PLACEHOLDERS]
    defaulted = trips.withColumn(
        "column_name", F.explode(F.array(*flagged_cols))
    ).filter(F.col("column_name").isNotNull())
    keys = ("column_name", OPERATOR, MODE)
    totals = demand.aggregate_totals(demand.coarse(defaulted, *keys), *keys)
    share = percent_of(F.col(N_ROWS), F.col(GROUP_TOTAL))
    return with_group_total(totals, N_ROWS, ["column_name"]).select(
        *keys, N_ROWS, PASSENGERS, share.alias("row_share")
    )


def _is_placeholder(column: str) -> Column:
    pattern = "|".join(PLACEHOLDERS[column])
    return F.col(column).isNull() | F.col(column).rlike(
        rf"(?iU)^\s*+(?:{pattern})\s*+\z"
    )


def infer_missing_modes(trips: DataFrame) -> DataFrame:
    """Infer missing modes from each line's most frequent mode, falling back to its operator's.

    Boat records are included because the missing mode may be a boat. Records without an operator
    are unrelated to each other, so no mode is inferred for them.
    """
    valid_records = demand.from_records(trips.filter(is_day(F.col(DAY))))
    normalized = with_display_names(
        demand.aggregate_totals(valid_records, *LINE_KEY, MODE)
    )
    mode_counts = checkpoint(demand.aggregate_totals(normalized, *LINE_KEY, MODE))
    known_modes = demand.filter_known_mode(mode_counts).filter(
        F.col(OPERATOR) != names.UNNAMED
    )
    mode_by_line = known_modes.groupBy(*LINE_KEY).agg(
        most_frequent(MODE).alias("line_mode")
    )
    mode_by_operator = (
        demand.aggregate_totals(known_modes, OPERATOR, MODE)
        .groupBy(OPERATOR)
        .agg(most_frequent(MODE).alias("operator_mode"))
    )
    line_mode = F.col("line_mode")
    operator_mode = F.col("operator_mode")
    basis = F.when(line_mode.isNotNull(), "line").when(
        operator_mode.isNotNull(), "operator"
    )
    return (
        mode_counts.filter(F.col(MODE).isNull())
        .join(mode_by_line, list(LINE_KEY), "left")
        .join(mode_by_operator, OPERATOR, "left")
        .select(
            *LINE_KEY,
            N_ROWS,
            PASSENGERS,
            F.coalesce(line_mode, operator_mode).alias(MODE),
            basis.otherwise("none").alias("basis"),
        )
    )


def arrival_delays(trips: DataFrame, allowed_delay_days: int = 1) -> DataFrame:
    """Summarize the delay in days from travel date to record arrival for each operator.

    The exact 99th percentile is computed from a histogram with one row per day of delay.
    """
    delay = F.datediff(F.col(RECEIVED_AT).cast("date"), parse_day(F.col(DAY)))
    delays = demand.coarse(trips.withColumn("delay", delay), OPERATOR, "delay")
    histogram = demand.aggregate_totals(delays, OPERATOR, "delay")
    window = Window.partitionBy(OPERATOR)
    cumulative_rows = F.sum(N_ROWS).over(window.orderBy("delay"))
    total_rows = F.sum(N_ROWS).over(window)
    is_late = F.col("delay") > allowed_delay_days
    return (
        histogram.withColumn("nearly_all", 100 * cumulative_rows >= 99 * total_rows)
        .groupBy(OPERATOR)
        .agg(
            F.sum(N_ROWS).alias(N_ROWS),
            _sum_where(is_late, N_ROWS).alias("n_late"),
            _sum_where(is_late, PASSENGERS).alias("late_passengers"),
            F.min(F.when(F.col("nearly_all"), F.col("delay"))).alias("p99_delay"),
            F.max("delay").alias("max_delay"),
        )
    )
