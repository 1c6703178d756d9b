"""Pipeline stages that turn raw documents into training sequences, with production parameters.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
but the last return documents with their input columns preserved, regardless of column names.

Null text is treated as empty, and long text is never truncated. Rows with a null ID are processed
normally but never treated as duplicates. Near-duplicate removal also deduplicates identical rows.
Empty input produces empty output. See each operator for its tie-breaking rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molinete.llm.credentials import SecretScanner
from molinete.llm.decontamination import Decontaminator
from molinete.llm.jaccard import JaccardJoin
from molinete.llm.packing import pack
from molinete.llm.quality import QualityModel, QualityTrainer
from molinete.llm.tables import TextCorpus
from molinete.llm.tasks import DOC_ID
from molinete.llm.tokens import tokenize_and_chunk

QUALITY_THRESHOLD = 0.3
N_FOLDS = 5
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `folder`."""
    return train_quality_model(TextCorpus(spark, folder)).accepted(
        docs, QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the lowest ID in each exact or near-duplicate cluster, and all texts with no words."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire short item."""
    return Decontaminator().clean(docs, TextCorpus(spark, folder).benchmark())


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Redact secrets and their linked credential parts without dropping any documents."""
    return SecretScanner().redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return one row per document chunk with its range, token ID checksum and packed position."""
    chunks_df = tokenize_and_chunk(docs, TOKENIZER_FILE, SEQUENCE_TOKENS)
    return pack(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def train_quality_model(corpus: TextCorpus) -> QualityModel:
    """Train the quality classifier, holding out a fifth of the labels for evaluation."""
    labels = corpus.labels().filter(~is_held_out())
    return QualityTrainer().fit(corpus.documents(), labels, "quality")


def is_held_out() -> Column:
    return F.crc32(F.col(DOC_ID).cast("string").cast("binary")) % N_FOLDS == 0
