"""Scoring text quality by compression.

Two zstandard dictionaries are trained, one on good and one on bad labelled
texts. A text that the good dictionary compresses better than the bad one
resembles the good texts. The difference of the two compressed sizes, relative
to their sum, becomes a probability through a logistic curve fitted on labelled
texts that trained neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.labelled import fold_of, labelled_sample
from assayline.sources.tables import read_table

DICTIONARY_BYTES = 110 << 10
# Dictionaries are trained on pieces of this length from all parts of the texts.
TRAINING_CHARS = 2000
# Texts are compressed in short pieces, so that the dictionary matters throughout a long one.
PIECE_BYTES = 256
HELD_OUT_FOLD, FOLDS = 1, 3


def logistic_fit(x: np.ndarray, y: np.ndarray, steps: int = 30, ridge: float = 1e-3) -> np.ndarray:
    """Weights (constant last) of a logistic regression of y on the columns of x, classes weighing the same."""
    x = np.column_stack([x, np.ones(len(x))])
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (weight * (p - y)) + ridge * w)
    return w


@dataclass
class CompressionClassifier:
    """Dictionaries of good and bad text, and the curve from compressed sizes to a probability."""

    good: bytes
    bad: bytes
    curve: np.ndarray | None = None

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [
            zstandard.ZstdCompressor(
                level=3,
                dict_data=zstandard.ZstdCompressionDict(d),
                write_content_size=False,
                write_dict_id=False,
            )
            for d in (self.good, self.bad)
        ]

    def difference(self, texts: Iterable[str | None]) -> np.ndarray:
        """Compressed size with the good dictionary less that with the bad one, as a percentage of their sum."""
        compressors, sizes = self._compressors(), []
        for text in texts:
            data = (text or "").encode()
            starts = range(0, len(data), PIECE_BYTES)
            sizes.append([sum(len(c.compress(data[i : i + PIECE_BYTES])) for i in starts) for c in compressors])
        good, bad = np.array(sizes, float).reshape(-1, 2).T
        return 100 * (good - bad) / np.maximum(good + bad, 1)

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability that each text is good; one half where the sample had only one class."""
        x = self.difference(texts)
        if self.curve is None:
            return np.full(len(x), 0.5)
        return 1 / (1 + np.exp(-np.clip(x * self.curve[0] + self.curve[1], -30, 30)))


def fit_quality(sample) -> CompressionClassifier:
    """Fit on a pandas frame of text and label (1 good): two thirds build the dictionaries, one third the curve."""
    build, hold = sample[sample.index % 3 != 0], sample[sample.index % 3 == 0]

    def dictionary(label: int) -> bytes:
        texts = build.loc[build["label"] == label, "text"]
        pieces = [t[i : i + TRAINING_CHARS].encode() for t in texts for i in range(0, len(t), TRAINING_CHARS)]
        try:
            return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
        except zstandard.ZstdError:
            # Too little text to train on is a dictionary as it is.
            return b"\n".join(pieces)

    model = CompressionClassifier(dictionary(1), dictionary(0))
    if hold["label"].nunique() == 2:
        model.curve = logistic_fit(model.difference(hold["text"])[:, None], hold["label"].to_numpy())
    return model


def score_quality(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """Add ``quality_score``, the probability that the whole text is good, to every row.

    Null and empty texts get the curve's value for a text of no length.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts.to_pylist()))

    return docs.withColumn("quality_score", score("text"))


def quality_scores(spark: SparkSession, data_dir: str, sample_rows: int = 3000) -> DataFrame:
    """Score every document's quality; learn from ``sample_rows`` labelled texts per class outside one fold of three."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    learnt = labels.where(fold_of(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD)
    model = fit_quality(labelled_sample(docs, learnt, "quality", sample_rows))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (fold_of(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
