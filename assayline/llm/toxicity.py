"""A small convolutional network that finds toxic texts.

Words are hashed and embedded, filters of one, two and three words slide over
the text, and the strongest response of each filter decides. The network is
trained in numpy on a bounded sample of labelled texts. Its output is then
calibrated for each language, guessed from the text's own letters, so that one
score limit suits all of them.

Scoring looks words up in a table of precomputed filter responses, for whole
Arrow batches at once and in blocks of bounded size, so the longest text needs
no more memory than a block and its own bytes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.hashing import NOT_ALPHANUMERIC, text_buffer, text_slices, word_hashes
from assayline.llm.labelled import fold_of, labelled_sample
from assayline.sources.tables import read_table

WIDTHS = (1, 2, 3)
FILTERS = 6
DIMENSIONS = 8
# Texts score at least this when they are toxic.
LIMIT = 0.3
HELD_OUT_FOLD, FOLDS = 2, 4
BLOCK_WORDS = 1 << 17

# Second bytes of the UTF-8 codes of letters typical of a language; the first byte is C3.
_LETTERS = {1: "äöüßÄÖÜ", 2: "èêçàùÈÊÇÀ", 3: "ñíóáúÑÍÓÁ"}
_LANGUAGES = 1 + len(_LETTERS)
_LETTER_LANGUAGE = np.zeros(256, np.int64)
for _language, _letters in _LETTERS.items():
    for _letter in _letters:
        _LETTER_LANGUAGE[_letter.encode()[1]] = _language


def guess_language(texts: pa.Array) -> np.ndarray:
    """0 for texts mostly in plain letters, else the group of _LETTERS most frequent in the text."""
    data, offsets = text_buffer(texts)
    at = np.nonzero(data[:-1] == 0xC3)[0]
    group = _LETTER_LANGUAGE[data[at + 1]]
    text = np.searchsorted(offsets, at, "right") - 1
    counts = np.bincount(text * _LANGUAGES + group, minlength=len(texts) * _LANGUAGES).reshape(-1, _LANGUAGES)
    # A few foreign letters in a long text do not make its language.
    counts[:, 0] = np.diff(offsets) // 100
    return counts.argmax(axis=1)


@dataclass
class ToxicityModel:
    """Known word hashes (sorted), their embeddings, the filters, the output weights and the calibration.

    Row 0 of ``embedding`` stands for every unknown word; the last row, all
    zeros, fills the gaps between texts.
    """

    words: np.ndarray
    embedding: np.ndarray
    filters: dict[int, np.ndarray]
    output: np.ndarray
    bias: float = 0.0
    slope: np.ndarray = field(default_factory=lambda: np.ones(_LANGUAGES))
    shift: np.ndarray = field(default_factory=lambda: np.zeros(_LANGUAGES))

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Embedding rows of word hashes."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at + 1, 0)

    def padded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Embedding rows of all texts with a gap after each, and where each text begins."""
        hashes, begins = word_hashes(texts, NOT_ALPHANUMERIC)
        gap = max(WIDTHS)
        out = np.full(len(hashes) + gap * len(texts), len(self.embedding) - 1)
        out[np.arange(len(hashes)) + gap * np.repeat(np.arange(len(texts)), np.diff(begins))] = self.rows(hashes)
        return out, begins[:-1] + gap * np.arange(len(texts))

    def logits(self, texts: pa.Array) -> np.ndarray:
        """The network's output for every text."""
        rows, begins = self.padded(texts)
        strongest = np.zeros((len(texts), len(WIDTHS) * FILTERS), np.float32)
        tables = {w: [(self.embedding @ self.filters[w][j]).astype(np.float32) for j in range(w)] for w in WIDTHS}
        for start in range(0, len(rows), BLOCK_WORDS):
            block = rows[start : start + BLOCK_WORDS + max(WIDTHS) - 1]
            n = min(BLOCK_WORDS, len(rows) - start)
            first = max(0, int(np.searchsorted(begins, start, "right")) - 1)
            last = int(np.searchsorted(begins, start + n))
            cuts = np.maximum(begins[first:last] - start, 0)
            for k, width in enumerate(WIDTHS):
                m = min(n, len(block) - width + 1)
                response = sum(table[block[j : j + m]] for j, table in enumerate(tables[width]))
                own = cuts < m
                best = np.maximum.reduceat(response, cuts[own], axis=0)
                part = strongest[first:last, k * FILTERS : (k + 1) * FILTERS]
                part[own] = np.maximum(part[own], best)
        return strongest @ self.output + self.bias

    def score(self, texts: pa.Array) -> np.ndarray:
        """Calibrated probability of being toxic; LIMIT is the border in every language."""
        language = guess_language(texts)
        z = self.slope[language] * (self.logits(texts) - self.shift[language]) + np.log(LIMIT / (1 - LIMIT))
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _new_model(texts: pa.Array, toxic: np.ndarray, min_texts: int, rng: np.random.Generator) -> ToxicityModel:
    """Words of at least ``min_texts`` texts; one dimension starts as the word's log-odds of being toxic."""
    hashes, begins = word_hashes(texts, NOT_ALPHANUMERIC)
    seen = pd.DataFrame({"word": hashes, "text": np.repeat(np.arange(len(texts)), np.diff(begins))}).drop_duplicates()
    seen["toxic"] = toxic[seen["text"]]
    count = seen.groupby("word")["toxic"].agg(["size", "sum"])
    count = count[count["size"] >= min_texts]
    odds = np.log((count["sum"] + 1) / (toxic.sum() + 2)) - np.log(
        (count["size"] - count["sum"] + 1) / ((1 - toxic).sum() + 2)
    )
    embedding = rng.normal(0, 0.05, (len(count) + 2, DIMENSIONS))
    embedding[:, 0] = np.concatenate([[0.0], odds, [0.0]])
    embedding[-1] = 0
    filters = {w: rng.normal(0, 0.05, (w, DIMENSIONS, FILTERS)) for w in WIDTHS}
    for w in WIDTHS:
        filters[w][:, 0] += 0.5 / w
    return ToxicityModel(
        count.index.to_numpy(np.uint64), embedding, filters, np.full(len(WIDTHS) * FILTERS, 0.1), bias=-2.0
    )


def _train(model: ToxicityModel, texts: pa.Array, toxic: np.ndarray, epochs: int, rng: np.random.Generator) -> None:
    """Gradient steps per batch of texts; only the strongest position of each filter passes a gradient."""
    rows, begins = model.padded(texts)
    ends = np.append(begins[1:], len(rows))
    for epoch in range(epochs):
        rate = 0.2 / (1 + epoch)
        for batch in np.array_split(rng.permutation(len(toxic)), max(1, len(toxic) // 64)):
            places, pooled = {}, []
            for w in WIDTHS:
                at = np.empty((len(batch), FILTERS), np.int64)
                best = np.empty((len(batch), FILTERS))
                for i, t in enumerate(batch):
                    own, m = rows[begins[t] : ends[t]], ends[t] - begins[t] - w + 1
                    response = sum(model.embedding[own[j : j + m]] @ model.filters[w][j] for j in range(w))
                    at[i] = response.argmax(axis=0)
                    best[i] = response[at[i], np.arange(FILTERS)]
                places[w] = at + begins[batch][:, None]
                pooled.append(best)
            pooled = np.maximum(np.concatenate(pooled, axis=1), 0)
            p = 1 / (1 + np.exp(-np.clip(pooled @ model.output + model.bias, -30, 30)))
            error = (p - toxic[batch]) / len(batch)
            back = error[:, None] * model.output * (pooled > 0)
            model.output -= rate * (pooled.T @ error)
            model.bias -= rate * error.sum()
            for k, w in enumerate(WIDTHS):
                delta = back[:, k * FILTERS : (k + 1) * FILTERS]
                for j in range(w):
                    word = rows[places[w] + j]
                    step = np.einsum("bf,bfd->df", delta, model.embedding[word])
                    change = delta[:, :, None] * model.filters[w][j].T
                    np.subtract.at(model.embedding, word, rate * change)
                    model.filters[w][j] -= rate * step
                model.embedding[-1] = 0


def _calibrate(model: ToxicityModel, texts: pa.Array, toxic: np.ndarray) -> None:
    """Per language, put the border where it separates best; languages with few texts use all texts."""
    logits, language = model.logits(texts), guess_language(texts)

    def border(z: np.ndarray, y: np.ndarray) -> float:
        order = np.argsort(z)
        z, y = z[order], y[order]
        # Errors when everything from position i on is called toxic; clean texts weigh as much as toxic ones.
        errors = np.append(0, np.cumsum(y)) + np.append(np.cumsum((1 - y)[::-1])[::-1], 0)
        least = np.nonzero(errors == errors.min())[0]
        i = least[len(least) // 2]
        return float((z[max(i - 1, 0)] + z[min(i, len(z) - 1)]) / 2)

    for group in range(_LANGUAGES):
        own = language == group
        if min(toxic[own].sum(), (1 - toxic[own]).sum()) < 20:
            own = np.ones(len(toxic), bool)
        if 0 < toxic[own].sum() < own.sum():
            model.shift[group] = border(logits[own], toxic[own])


def fit_toxicity(sample: pd.DataFrame, epochs: int = 4, min_texts: int = 3, seed: int = 5) -> ToxicityModel:
    """Train on two thirds of a frame of text and label (1 toxic), calibrate on all of it.

    With one class only, or no rows, the model gives every text a score below
    the limit unless all labels are toxic.
    """
    rng = np.random.default_rng(seed)
    texts, toxic = pa.array(sample["text"].tolist(), pa.string()), sample["label"].to_numpy(np.int64)
    fit = np.arange(len(toxic)) % 3 != 0
    model = _new_model(texts.filter(pa.array(fit)), toxic[fit], min_texts, rng)
    if 0 < toxic[fit].sum() < fit.sum():
        _train(model, texts.filter(pa.array(fit)), toxic[fit], epochs, rng)
        _calibrate(model, texts, toxic)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add the probability that each whole text is toxic; null and empty texts have no words and score low."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([p for part in text_slices(texts) for p in model.score(part)], pa.float64())

    return docs.withColumn(column, score("text"))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000) -> ToxicityModel:
    """Fit on up to ``sample_rows`` labelled texts per class, outside one fold of four."""
    learnt = labels.where(fold_of(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD)
    return fit_toxicity(labelled_sample(docs, learnt, "toxic", sample_rows))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity and mark those at or above the limit."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), model, "score").select(
        "doc_id",
        (fold_of(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= LIMIT).cast("int").alias("predicted"),
    )
