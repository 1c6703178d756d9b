"""Readers for corpus input tables, each a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from molinete.errors import opening
from molinete.frames import repartition_if_few_splits


@dataclass(frozen=True)
class TextCorpus:
    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents table: `doc_id`, `text` and any additional columns."""
        return repartition_if_few_splits(self._read("documents"), "doc_id")

    def pages(self) -> DataFrame:
        """Read the pages table: `page_id`, `url` and `html`."""
        return repartition_if_few_splits(self._read("pages"), "page_id")

    def labels(self) -> DataFrame:
        """Read the labels for a subset of the documents: `doc_id` and `quality` (0 or 1)."""
        return self._read("labels")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that must be excluded from training: `item_id` and `text`."""
        return self._read("benchmark")

    def embeddings(self) -> DataFrame:
        """Read the embeddings table: `vec_id` and `embedding`."""
        return self._read("embeddings")

    def _read(self, table: str) -> DataFrame:
        path = f"{self.folder}/{table}.parquet"
        with opening(path):
            return self.spark.read.parquet(path)
