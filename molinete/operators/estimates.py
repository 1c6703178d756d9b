"""Approximate analytics using sketches, sampling and bootstrap resampling.

Random values are derived from a seeded hash of the data, so sampling is deterministic across
clusters, partitionings and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molinete.columns import (
    LINE_KEY,
    MODE,
    MONTH,
    N_ROWS,
    OPERATOR,
    PASSENGERS,
    PROVINCE,
    QUANTITY,
    RAIN,
    RAIN_LABEL,
)
from molinete.frames import repartition_across_cores
from molinete.functions.measures import array_mean, percent_change
from molinete.operators import kpis
from molinete.operators.charts import with_rain_label
from molinete.operators.demand import aggregate_totals
from molinete.operators.ranking import GROUP_TOTAL, with_group_total

SEED = 20250101
RAIN_GROUP = (MODE, RAIN_LABEL)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 registers give a standard error of 0.8 percent; small sets are counted exactly.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Number of rows a task buffers before selecting those with the smallest sampling keys.
_ROWS_PER_DRAW = 2**21
_RESAMPLES_PER_CHUNK = 250


def estimate_active_lines(demand: DataFrame) -> DataFrame:
    """Estimate distinct operators and lines per province, by month and overall (null month).

    Only HLL sketches are shuffled. Overall counts come from merging the monthly sketches.
    """
    key_hashes = {"n_operators": F.xxhash64(OPERATOR), "n_lines": F.xxhash64(*LINE_KEY)}
    monthly_sketches = demand.groupBy(PROVINCE, MONTH).agg(
        F.sum(N_ROWS).alias(N_ROWS),
        *[
            F.hll_sketch_agg(expr, _SKETCH_BITS).alias(name)
            for name, expr in key_hashes.items()
        ],
    )
    return (
        monthly_sketches.withColumn(MONTH, F.explode(F.array(MONTH, F.lit(None))))
        .groupBy(PROVINCE, MONTH)
        .agg(
            F.sum(N_ROWS).alias(N_ROWS),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in key_hashes
            ],
        )
    )


def estimate_passenger_quantiles(
    records: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Estimate quantiles of passengers per record for each mode on wet and dry days."""
    quantiles = F.percentile_approx(
        PASSENGERS, list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_rain_label(records, conditions)
        .groupBy(*RAIN_GROUP)
        .agg(
            F.count("*").alias(N_ROWS),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_heavy_hitter_operators(
    demand: DataFrame, min_percent: float = 1.0
) -> DataFrame:
    """Return operators with at least `min_percent` of all passengers, along with `grand_total`.

    No sketch is needed because partial aggregation reduces each task to one row per operator.
    """
    grand_total = F.col("grand_total")
    return (
        aggregate_totals(demand, OPERATOR)
        .select(
            OPERATOR,
            PASSENGERS,
            demand.agg(F.sum(PASSENGERS)).scalar().alias("grand_total"),
        )
        .filter(
            (grand_total > 0) & (100.0 * F.col(PASSENGERS) >= min_percent * grand_total)
        )
    )


def sampled_rain_by_mode(
    records: DataFrame,
    conditions: DataFrame,
    id_col: str,
    sample_size: int = 5000,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the rain chart from up to `sample_size` records per mode and rain label."""
    labelled = with_rain_label(records, conditions)
    samples = sample_values(labelled, RAIN_GROUP, PASSENGERS, id_col, sample_size, seed)
    n_sampled = F.size("sample").cast("bigint")
    mean = array_mean(F.col("sample"))
    return samples.select(
        *RAIN_GROUP, N_ROWS, n_sampled.alias("n_sampled"), mean.alias(QUANTITY)
    )


def sample_values(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    id_col: str,
    sample_size: int,
    seed: int = SEED,
) -> DataFrame:
    """Return each group's `n_rows` and a `sample` of up to `sample_size` values, without replacement.

    Each row gets a sampling key (`ticket`) hashed from `id_col`, and the smallest keys are selected.
    In a single scan, each task counts its rows and keeps its smallest keys. Following Meng,
    "Scalable Simple Random Sampling and Stratified Sampling" (2013), keys above a rejection
    threshold are dropped before the final merge. The probability that this leaves too few rows
    is below e**-50.
    """
    keys = list(group_cols)
    buffer_limit = _ROWS_PER_DRAW

    def select_bottom_k(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = (
            pa.Table.from_batches(buffer)
            .sort_by("ticket")
            .group_by(keys, use_threads=False)
        )
        aggregated = grouped.aggregate(
            [("ticket", "count"), ("ticket", "list"), ("value", "list")]
        )
        bottom_k = [
            pc.list_slice(aggregated[f"{name}_list"], 0, sample_size)
            for name in ("ticket", "value")
        ]
        columns = [
            *aggregated.select(keys).columns,
            aggregated["ticket_count"],
            *bottom_k,
        ]
        return pa.table(columns, [*keys, "n", "ticket", "value"]).to_batches()

    def sample_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= buffer_limit:
                yield from select_bottom_k(buffer)
                buffer = []
        if buffer:
            yield from select_bottom_k(buffer)

    sampling_key = F.xxhash64(F.lit(seed), id_col) / 2.0**64 + 0.5
    keyed = df.select(
        *keys, sampling_key.alias("ticket"), F.col(value_col).alias("value")
    )
    dtypes = dict(keyed.dtypes)
    fields = [f"`{name}` {dtypes[name]}" for name in keys]
    schema = f"{', '.join(fields)}, n bigint, ticket array<double>, value array<{dtypes['value']}>"
    threshold = (sample_size + 50 + math.sqrt(2500 + 100 * sample_size)) / F.col(
        GROUP_TOTAL
    )
    candidates = F.filter(
        F.arrays_zip("ticket", "value"), lambda x: x["ticket"] <= threshold
    )
    sample = F.slice(
        F.sort_array(F.flatten(F.collect_list(candidates))), 1, sample_size
    )
    return (
        with_group_total(keyed.mapInArrow(sample_partition, schema), "n", keys)
        .groupBy(*keys, F.col(GROUP_TOTAL).alias(N_ROWS))
        .agg(sample["value"].alias("sample"))
    )


def bootstrap_rain_impact_intervals(
    demand: DataFrame,
    conditions: DataFrame,
    n_resamples: int = 10_000,
    min_days: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Compute each province's rain impact with a 95 percent bootstrap confidence interval.

    Wet and dry days are resampled separately. A single outlier day makes the bootstrap distribution
    multimodal, so thousands of resamples are needed for stable percentiles.
    """
    passengers, rain = F.col(PASSENGERS), F.col(RAIN)
    provinces = (
        kpis.compute_daily_totals(demand, conditions, [PROVINCE])
        .groupBy(PROVINCE)
        .agg(
            *kpis.rain_aggregates(),
            F.sort_array(F.collect_list(F.when(rain > 0, passengers))).alias("wet"),
            F.sort_array(F.collect_list(F.when(rain == 0, passengers))).alias("dry"),
        )
        .filter(F.least("wet_days", "dry_days") >= min_days)
    )
    interval = F.percentile("impact", [0.025, 0.975])
    return (
        _resample_impacts(provinces, n_resamples, seed)
        .groupBy(PROVINCE, "imp_lluvia")
        .agg(interval[0].alias("imp_low"), interval[1].alias("imp_high"))
    )


def _resample_impacts(provinces: DataFrame, n_resamples: int, seed: int) -> DataFrame:
    """Compute each resample's `impact`. Draws are exploded and aggregated within the same task."""
    chunk_starts = F.explode(
        F.sequence(F.lit(1), F.lit(n_resamples), F.lit(_RESAMPLES_PER_CHUNK))
    )
    chunk_end = F.least(F.col("start") + _RESAMPLES_PER_CHUNK - 1, F.lit(n_resamples))

    def resampled_mean(array_col: str) -> Column:
        daily_totals = F.col(array_col)
        draw_no = F.col("draw_no")
        index = F.pmod(
            F.xxhash64("resample", draw_no, F.lit(array_col)), F.size(daily_totals)
        )
        return F.avg(
            F.when(draw_no <= F.size(daily_totals), daily_totals[index.cast("int")])
        )

    return (
        repartition_across_cores(
            provinces.withColumn("start", chunk_starts), PROVINCE, "start"
        )
        .withColumn("resample", F.explode(F.sequence("start", chunk_end)))
        .withColumn("resample", F.xxhash64(F.lit(seed), PROVINCE, "resample"))
        .withColumn(
            "draw_no",
            F.explode(F.sequence(F.lit(1), F.greatest("wet_days", "dry_days"))),
        )
        .groupBy(PROVINCE, "imp_lluvia", "start", "resample")
        .agg(
            percent_change(resampled_mean("wet"), resampled_mean("dry")).alias("impact")
        )
    )
