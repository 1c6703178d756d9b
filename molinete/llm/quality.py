"""A fastText-style quality classifier using supervised subword embeddings.

A document is represented by the mean embedding of its hashed word and character n-grams, which a
softmax layer maps to label probabilities (Joulin et al., "Bag of Tricks for Efficient Text
Classification", 2017). Both layers are trained jointly by stochastic gradient descent on a
bounded sample. Scoring is a single pass over full texts, with no shuffle.

Null text is treated as empty, and empty text is scored by the bias alone. Long text is not
truncated, and the threshold is inclusive. Rows are scored independently, so duplicate rows and null
IDs are scored normally and empty input gives empty output. Other columns never affect the score.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molinete.llm import arrays, tasks
from molinete.llm.subwords import SubwordHasher
from molinete.llm.tasks import DOC_ID, Columns
from molinete.scratch import stage

SCORE = "score"

# Character n-grams take about a dozen passes over each chunk, so it should fit in the CPU cache.
_CHUNK_BYTES = 2**17
# Smooth each mean with this many zero vectors so that a few words cannot get a text rejected.
_DAMPING = 50
# Document frequency at which an n-gram is trained at the full learning rate.
_COMMON_FEATURE_THRESHOLD = 16


class Example(NamedTuple):
    label: int
    buckets: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Binary classifier with one embedding per hash bucket and a softmax over labels 0 and 1."""

    subwords: SubwordHasher
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score` (the probability of label 1) for each input row."""
        return self._scored(tasks.select_id_and_text(docs))

    def accepted(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least `threshold`, preserving all columns."""
        return tasks.unwrap_rows(
            self._scored(tasks.wrap_rows(docs)).filter(F.col(SCORE) >= threshold)
        )

    def _scored(self, df: DataFrame) -> DataFrame:
        """Score each row. Both layers are linear, so only one weight per bucket is broadcast."""
        subwords = self.subwords
        bias = float(self.bias[1] - self.bias[0])
        bucket_weights = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        broadcast_weights = df.sparkSession.sparkContext.broadcast(bucket_weights)

        def score_batch(texts: pa.Array) -> Columns:
            totals = np.zeros(len(texts))
            counts = np.zeros(len(texts))
            for buckets, bounds in subwords.families(texts):
                totals += arrays.run_sums(broadcast_weights.value.take(buckets), bounds)
                counts += np.diff(bounds)
            margins = bias + totals / (counts + _DAMPING)
            return [np.exp(-np.logaddexp(0, -margins))]

        return tasks.compute_text_features(
            df, score_batch, f"{SCORE} double", _CHUNK_BYTES
        )


@dataclass(frozen=True)
class QualityTrainer:
    """Fits a `QualityModel` on documents sampled by a hash of `doc_id`.

    The sample has at most `max_examples` full documents, with at most `max_entries` distinct
    n-gram entries in total (8 bytes each). Only the sample is collected to the driver. Training
    runs for `epochs` epochs, or more if needed to reach `min_steps`.
    """

    subwords: SubwordHasher = SubwordHasher()
    dimensions: int = 8
    max_examples: int = 3000
    max_entries: int = 8_000_000
    epochs: int = 4
    min_steps: int = 4000
    learning_rate: float = 0.5
    seed: int = 0

    def fit(
        self, docs: DataFrame, labels: DataFrame, label_col: str = "label"
    ) -> QualityModel:
        """Train on the documents labelled 0 or 1 in `labels`. Other labels are ignored.

        Conflicting labels resolve to the minimum. With no labelled documents, every score is 0.5.
        """
        model = self.descend(self._examples(docs, labels, label_col))
        tasks.release_memory()
        return model

    def descend(self, examples: list[Example]) -> QualityModel:
        """Minimize cross-entropy with SGD, decaying the learning rate linearly to zero.

        Updates scale with document frequency, so common n-grams are learned before rare ones, and
        are normalized so that long and short documents contribute equally. The bias is fixed at the
        log class prior, so a text with no evidence scores the base rate.
        """
        rng = np.random.default_rng(self.seed)
        embeddings = np.zeros((self.subwords.n_buckets, self.dimensions), np.float32)
        output = rng.normal(0, self.dimensions**-0.5, (self.dimensions, 2)).astype(
            np.float32
        )
        doc_freq = np.zeros(len(embeddings), np.float32)
        label_counts = np.ones(2, np.float32)
        for label, buckets, _ in examples:
            doc_freq[buckets] += 1
            label_counts[label] += 1
        bias = np.log(label_counts)
        lr_scales = np.minimum(doc_freq, _COMMON_FEATURE_THRESHOLD) ** 2
        epochs = max(self.epochs, -(-self.min_steps // max(len(examples), 1)))
        order = [
            index for _ in range(epochs) for index in rng.permutation(len(examples))
        ]
        for step, index in enumerate(order):
            label, buckets, term_freqs = examples[index]
            lr = self.learning_rate * (1 - step / len(order))
            vectors = embeddings.take(buckets, axis=0)
            step_sizes = term_freqs * lr_scales.take(buckets)
            mean = term_freqs @ vectors
            logits = mean @ output + bias
            error = np.exp(logits - np.logaddexp(*logits))
            error[label] -= 1
            vectors -= np.outer(
                step_sizes / (step_sizes @ term_freqs), lr * output @ error
            )
            embeddings[buckets] = vectors
            output -= np.outer(mean, error) * (lr / (1 + mean @ mean))
        return QualityModel(self.subwords, embeddings, output, bias)

    def _examples(
        self, docs: DataFrame, labels: DataFrame, label_col: str
    ) -> list[Example]:
        typed_labels = labels.select(
            F.col(DOC_ID).cast("bigint"), F.col(label_col).cast("int").alias("y")
        )
        sampled_labels = (
            typed_labels.filter(F.col(DOC_ID).isNotNull() & F.col("y").isin(0, 1))
            .groupBy(DOC_ID)
            .agg(F.min("y").alias("label"))
            .withColumn("ticket", F.xxhash64(DOC_ID, F.lit(self.seed)))
            .orderBy("ticket")
            .limit(self.max_examples)
        )
        sample = (
            tasks.select_id_and_text(docs)
            .join(F.broadcast(sampled_labels), DOC_ID)
            .drop(DOC_ID)
            .distinct()
        )
        schema = "n bigint, buckets array<int>, shares array<float>"
        features = stage(
            tasks.compute_text_features(sample, self._bags, schema, _CHUNK_BYTES)
        )
        sizes = sorted(features.groupBy("ticket").agg(F.sum(F.col("n") + 1)).collect())
        running_totals = accumulate(size for _, size in sizes)
        n_in_budget = len(
            list(takewhile(lambda total: total <= self.max_entries, running_totals))
        )
        if n_in_budget < len(sizes):
            features = features.filter(F.col("ticket") < sizes[n_in_budget].ticket)
        table = features.toArrow()
        list_columns = [table[name] for name in ("buckets", "shares")]
        return [
            Example(
                table["label"][row].as_py(),
                *(col[row].values.to_numpy() for col in list_columns),
            )
            for row in np.lexsort([table["n"].to_numpy(), table["ticket"].to_numpy()])
        ]

    def _bags(self, texts: pa.Array) -> Columns:
        buckets, counts, bounds = self.subwords.bags(texts)
        term_freqs = counts / np.repeat(
            arrays.run_sums(counts, bounds) + _DAMPING, np.diff(bounds)
        )
        return [
            np.diff(bounds),
            tasks.build_list_array(bounds, buckets.astype(np.int32)),
            tasks.build_list_array(bounds, term_freqs.astype(np.float32)),
        ]
