"""Pipeline from raw documents to packed training sequences, persisting each stage as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from molinete.llm import stages
from molinete.llm.tables import TextCorpus
from molinete.scratch import stage

STAGES = [
    ("quality_classifier", stages.drop_low_quality),
    ("ngram_jaccard_join", stages.drop_near_duplicates),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("secret_scans", stages.redact_secrets),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`. Each reads the previous stage's saved output."""
    docs = TextCorpus(spark, sf_dir).documents()
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
