"""Queries that run each operator with production settings on a full table in an input folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molinete.llm import credentials, pii, spans, stages
from molinete.llm.decontamination import Decontaminator
from molinete.llm.extraction import MainTextExtractor
from molinete.llm.jaccard import JaccardJoin
from molinete.llm.pivot_search import VEC_ID, VECTOR, PivotIndex, quantize
from molinete.llm.sharding import ShardTable
from molinete.llm.spans import SPANS
from molinete.llm.tables import TextCorpus
from molinete.llm.tasks import DOC_ID, TEXT

N_SHARDS = 256
QUANTIZATION = 256
N_NEIGHBOURS = 5
QUERY_EVERY = 50

# Brute-force DuckDB reference queries that the tests use to validate two of the operators.
BENCHMARK_OVERLAP_SQL = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark) texts(is_item, id, text)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest(list_transform(range(1, len(words) - width + 2),
            lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS word
    FROM windows d JOIN windows i USING (phrase) WHERE i.is_item AND NOT d.is_item
), summed AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM split LEFT JOIN summed USING (id) WHERE NOT is_item
"""
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate cluster."""
    return JaccardJoin().components(TextCorpus(spark, folder).documents())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    corpus = TextCorpus(spark, folder)
    predicted = (
        (F.col("score") >= stages.QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    scores = stages.train_quality_model(corpus).scores(corpus.documents())
    return scores.select(
        DOC_ID, stages.is_held_out().alias("held_out"), "score", predicted
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of 256 shards by its ID."""
    return ShardTable.of(range(N_SHARDS)).assign(
        TextCorpus(spark, folder).documents(), [DOC_ID]
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""
    docs = TextCorpus(spark, folder).documents()
    return _build_span_report(
        pii.PiiFinder.fit(docs).scan(docs), pii.RULE_KINDS, lambda s: s.by_rule
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return secrets and related spans per document, with counts and a digest of strong matches."""
    detections = credentials.SecretScanner().scan(TextCorpus(spark, folder).documents())
    kinds = credentials.STRONG_KINDS
    return _build_span_report(detections, kinds, lambda span: span.kind.isin(*kinds))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark contamination: overlapping word count and matched items."""
    corpus = TextCorpus(spark, folder)
    item_ids = F.sort_array(
        F.array_distinct(F.col("matches.item_id").cast("array<string>"))
    )
    return (
        Decontaminator()
        .scan(corpus.documents(), corpus.benchmark())
        .select(
            DOC_ID,
            "n_words",
            "n_hit",
            F.size(item_ids).cast("bigint").alias("n_items"),
            F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
        )
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, dropping boilerplate found by per-host repetition or markup."""
    texts = MainTextExtractor().extract(TextCorpus(spark, folder).pages())
    return texts.withColumn("n_chars", F.char_length(TEXT).cast("bigint"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five other vectors by integer inner product for every 50th vector."""
    vector = quantize(F.col("embedding"), QUANTIZATION).alias(VECTOR)
    vectors = TextCorpus(spark, folder).embeddings().select(VEC_ID, vector)
    queries = vectors.filter(F.col(VEC_ID) % QUERY_EVERY == 0)
    return PivotIndex.build(vectors).search(queries, N_NEIGHBOURS)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return stages.pack_sequences(spark, TextCorpus(spark, folder).documents(), folder)


def _build_span_report(
    detections: DataFrame,
    kinds: Sequence[str],
    is_confident: Callable[[Column], Column],
) -> DataFrame:
    confident_spans = F.filter(SPANS, is_confident)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(confident_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return detections.select(
        DOC_ID,
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(spans.format_spans(confident_spans), 256).alias("base_sha256"),
        spans.format_spans(F.col(SPANS)).alias(SPANS),
    )
