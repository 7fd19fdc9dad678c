"""Quality classifier: documents as averages of learned word and letter-group vectors.

Words and groups of letters are hashed to a fixed number of vectors. A document's vector is
their mean, and a softmax over two classes gives its score. The vectors and the output layer
are trained together by stochastic gradient descent on a bounded sample of labelled
documents; scoring then runs over all texts in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.hashing import letter_hashes, windows, word_hashes
from meterflow.llm.tables import read

#: Labelled documents that a model is trained on, at most.
SAMPLE = 3_000
BUCKETS = 1 << 15
DIMENSIONS = 8
EPOCHS = 6
LETTERS = (2, 3)
#: Documents that score at least this are good.
THRESHOLD = 0.3
#: One in so many labelled documents is never trained on.
FOLDS = 5


def _features(text: str | None) -> Iterator[np.ndarray]:
    """Vector numbers of all words, word pairs and letter groups, a window of the text at a time.

    A pair's hash is the difference of its words', so a word said twice has the same vector
    whatever the word.
    """
    for data in windows(text):
        words = word_hashes(data)
        for hashes in (words, words[1:] - words[:-1], *(letter_hashes(data, n) for n in LETTERS)):
            yield (hashes % np.uint64(BUCKETS)).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """``weights`` has each vector's pull towards the good class; the softmax of two classes needs no more."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Likelihood from 0 to 1 that a text is good; that of the classes at large for one without words."""
        total, count = 0.0, 0
        for numbers in _features(text):
            total += float(self.weights[numbers].sum())
            count += len(numbers)
        return float(1 / (1 + np.exp(-np.clip(total / max(count, 1) + self.bias, -50, 50))))


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: list[int], seed: int = 0) -> QualityModel:
    """Fit by gradient descent, one document a step.

    A bag has the numbers of the vectors in a document and their shares, which add up to 1.
    """
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = random.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    steps = EPOCHS * max(1, len(bags))
    for step, i in enumerate(i for _ in range(EPOCHS) for i in random.permutation(len(bags))):
        numbers, shares = bags[i]
        rate = 2.0 * (1 - step / steps)
        hidden = shares @ vectors[numbers]
        logits = hidden @ output + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[i]] -= 1
        back = output @ error
        output -= rate * np.outer(hidden, error)
        bias -= 0.05 * rate * error
        # Normalised, so that a text of few different words doesn't take a larger step than others.
        vectors[numbers] -= 0.05 * rate * np.outer(shares / (shares @ shares + 1e-9), back)
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Train on at most ``sample`` labelled documents, picked by a hash, none of them held out.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with missing values don't count.
    Without any labels all texts score 0.5.
    """
    usable = labels.select("doc_id", "quality").where("doc_id IS NOT NULL AND quality IN (0, 1)").where(~held_out(F.col("doc_id")))
    picked = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)

    @F.pandas_udf("numbers binary, shares binary")
    def bag(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            counts = np.zeros(BUCKETS, np.int64)
            for numbers in _features(text):
                counts += np.bincount(numbers, minlength=BUCKETS)
            used = np.flatnonzero(counts).astype(np.int32)
            rows.append((used.tobytes(), (counts[used] / max(1, counts.sum())).astype(np.float32).tobytes()))
        return pd.DataFrame(rows, columns=["numbers", "shares"])

    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # the sample is bounded
    rows = texts.select("doc_id", "quality", bag("text").alias("b")).select("doc_id", "quality", "b.*").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], bytes(r["numbers"])))
    bags = [(np.frombuffer(r["numbers"], np.int32), np.frombuffer(r["shares"], np.float32)) for r in rows]
    return train(bags, [r["quality"] for r in rows])


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Each text's score from 0 to 1; also for empty and missing ones."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([shared.value.score(t) for t in batch], dtype="float64")

    return scores(text)


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least ``THRESHOLD``, with all their columns."""
    model = fit_quality(documents, labels)
    return documents.where(quality_score(documents.sparkSession, model, documents["text"]) >= THRESHOLD)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict of every document, and whether it was held out of training."""
    documents = read(spark, data_dir, "documents")
    model = fit_quality(documents, read(spark, data_dir, "labels"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
