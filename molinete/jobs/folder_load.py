"""Load a folder of trip files, with per-file status tracking and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molinete.columns import FACT_COLUMNS, N_ROWS, PASSENGERS, QUANTITY, SOURCE_FILE
from molinete.frames import empty_dataframe
from molinete.jobs.fact_load import LoadOptions, LoadReport, load_fact
from molinete.jobs.reporting import quarantine_rejects
from molinete.sources.status import is_ok
from molinete.sources.trip_folder import read_folder
from molinete.warehouse import Warehouse, schemas


def load_folder(
    folder: str,
    weather_days: DataFrame,
    warehouse: Warehouse,
    options: LoadOptions = LoadOptions(),
) -> LoadReport:
    """Load the records from a folder's readable files, tagging each with its `source_file`.

    Every file's validation status is written first, so it is available if the load is rejected.
    """
    delivery = read_folder(warehouse.spark, folder)
    warehouse.delivered_files.replace(delivery.verdicts)
    rejected = warehouse.delivered_files.read().filter(~is_ok())
    quarantine_rejects("trip files", rejected, warehouse.rejected_files)
    return load_fact(delivery.records, weather_days, warehouse.fact, options)


def reconcile_files(warehouse: Warehouse) -> DataFrame:
    """Return each file in the latest folder load with its status and its fact table totals.

    The totals are `n_rows`, `pasajeros` and `n_further` (non-null values in extra source columns).
    """
    if SOURCE_FILE in warehouse.fact.version().schema.names:
        fact = warehouse.fact.read()
    else:
        fact = empty_dataframe(warehouse.spark, f"{schemas.FACT}, {SOURCE_FILE} string")
    known_cols = (*FACT_COLUMNS, SOURCE_FILE)
    names = [
        name if name in known_cols else f"further_{i}"
        for i, name in enumerate(fact.columns)
    ]
    extra_values = F.array(
        *[F.col(name).cast("string") for name in names if name not in known_cols]
    )
    n_extra_values = F.size(F.array_compact(extra_values))
    measures = {N_ROWS: F.lit(1), PASSENGERS: QUANTITY, "n_further": n_extra_values}
    file_totals = (
        fact.toDF(*names)
        .groupBy(F.col(SOURCE_FILE).alias("file_name"))
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
    )
    return (
        warehouse.delivered_files.read()
        .join(file_totals, "file_name", "left")
        .fillna(0, [*measures])
    )
