"""Predict how toxic texts are, on an ordered scale.

A cumulative-link model gives each text one value, a sum of the weights of its distinct words, and compares it with
rising thresholds: the chance of exceeding grade k falls as threshold k rises.  All thresholds share the word weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtrace.llm.frames import lists, map_arrow, table
from curbtrace.llm.wordhash import ALNUM, words

#: Labelled documents of each grade from which the model is fitted.
TRAINING_DOCUMENTS = 4000
#: Words are told apart by so many bits of their hash, and need so many training documents to count.
WORD_BITS, LEAST_DOCUMENTS = 18, 8

_STEPS, _RATE, _DECAY = 400, 0.2, 1e-4


def distinct_words(texts: pa.Array) -> list[np.ndarray]:
    """Hashed distinct words of each whole text; null has none."""
    out = []
    for w in words(texts, ALNUM):
        n = len(w.bounds) - 1
        own = np.unique((np.repeat(np.arange(n), np.diff(w.bounds)) << WORD_BITS) | (w.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64))
        edges = np.searchsorted(own, np.arange(n + 1) << WORD_BITS)
        out += [own[a:b] & ((1 << WORD_BITS) - 1) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return out


@dataclass(frozen=True)
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, texts: list[np.ndarray]) -> np.ndarray:
        """The chance of each text, by row, to exceed each grade but the last."""
        value = np.array([self.weights[x].sum() for x in texts])
        return 1 / (1 + np.exp(np.clip(self.thresholds - value[:, None], -30, 30)))


def fit(texts: list[np.ndarray], grades: np.ndarray, importance: np.ndarray) -> SeverityModel:
    """Maximum likelihood under a small penalty on large weights; grades count from 0."""
    row, word = np.repeat(np.arange(len(texts)), list(map(len, texts))), np.concatenate(texts)
    frequent = np.bincount(word, minlength=1 << WORD_BITS) >= LEAST_DOCUMENTS
    row, word = row[frequent[word]], word[frequent[word]]
    importance = importance / importance.sum()
    levels = int(grades.max())
    weights, steps = np.zeros(1 << WORD_BITS), np.zeros(levels)
    state = [[0.0, 0.0], [0.0, 0.0]]
    for turn in range(1, _STEPS + 1):
        # The first threshold is free, each further one lies above the last.
        thresholds = np.cumsum(np.concatenate([steps[:1], np.exp(steps[1:])]))
        value = np.bincount(row, weights=weights[word], minlength=len(texts))
        below = np.concatenate([np.zeros((len(texts), 1)), 1 / (1 + np.exp(np.clip(value[:, None] - thresholds, -30, 30))), np.ones((len(texts), 1))], axis=1)
        k = np.arange(len(texts))
        upper, lower = below[k, grades + 1], below[k, grades]
        chance = np.maximum(upper - lower, 1e-12)
        by_value = importance * (upper * (1 - upper) - lower * (1 - lower)) / chance
        by_threshold = np.zeros(levels + 2)
        np.add.at(by_threshold, grades + 1, -importance * upper * (1 - upper) / chance)
        np.add.at(by_threshold, grades, importance * lower * (1 - lower) / chance)
        tail = np.cumsum(by_threshold[1:-1][::-1])[::-1]
        slopes = (np.bincount(word, weights=by_value[row], minlength=len(weights)) + _DECAY * weights, tail * np.concatenate([np.ones(1), np.exp(steps[1:])]))
        moves = []
        for s, slope in zip(state, slopes, strict=True):
            s[0], s[1] = 0.9 * s[0] + 0.1 * slope, 0.99 * s[1] + 0.01 * slope**2
            moves.append(_RATE * (s[0] / (1 - 0.9**turn)) / (np.sqrt(s[1] / (1 - 0.99**turn)) + 1e-8))
        weights, steps = weights - moves[0], steps - moves[1]
    return SeverityModel(weights.astype(np.float32), np.cumsum(np.concatenate([steps[:1], np.exp(steps[1:])])))


def trained(docs: DataFrame, grades: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> SeverityModel:
    """The model for ``grades`` (doc_id, grade), whole numbers from 0 on, of which a bounded number is used.

    Where documents are only marked as toxic or not, the half of the toxic ones that a first model finds more toxic
    becomes a grade of its own, so that severity can still be told.
    """
    known = grades.where("doc_id is not null and grade is not null").groupBy(F.col("doc_id").alias("id")).agg(F.max("grade").cast("int").alias("grade"))
    counts = dict(known.groupBy("grade").count().collect())
    if len(counts) < 2:
        return SeverityModel(np.zeros(1 << WORD_BITS, np.float32), np.array([30.0]))
    chosen = None
    for grade in sorted(counts):
        part = known.where(F.col("grade") == grade).orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS)
        chosen = part if chosen is None else chosen.union(part)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")
    rows = map_arrow(texts.select("grade", "text"), lambda b: {"grade": b["grade"], "words": lists(distinct_words(b["text"]), pa.int32())}, "grade int, words array<int>").toArrow()
    found = [np.asarray(x.values) for x in rows["words"]]
    original = rows["grade"].to_numpy()
    present, grade = np.unique(original, return_inverse=True)
    if len(present) < 2:
        return SeverityModel(np.zeros(1 << WORD_BITS, np.float32), np.array([30.0]))
    importance = np.array([counts[g] for g in present.tolist()])[grade] / np.bincount(grade)[grade]
    model = fit(found, grade, importance)
    if len(present) == 2:
        severity = model.exceeds(found)[:, 0]
        grade = grade + ((grade == 1) & (severity > np.median(severity[grade == 1])))
        if grade.max() == 2:
            model = fit(found, grade, importance)
    return model


def severity(docs: DataFrame, grades: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, expected_severity, grade, toxic) of each document.

    ``grade`` is the highest that is more likely reached than not, ``toxic`` tells whether that is over 0.  Null and
    empty texts have the severity of a text without known words.  Without labels of two grades all are 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(trained(docs, grades, id_column, text_column))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batch: pa.RecordBatch) -> dict:
        exceeds = model.value.exceeds(distinct_words(batch["text"])) if len(batch) else np.zeros((0, 1))
        return {"id": batch["id"], "expected_severity": exceeds.sum(axis=1), "grade": (exceeds >= 0.5).sum(axis=1), "toxic": exceeds[:, 0] >= 0.5}

    kind = rows.schema["id"].dataType.simpleString()
    return map_arrow(rows, run, f"id {kind}, expected_severity double, grade int, toxic boolean").withColumnRenamed("id", id_column)


def document_severity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from the labels table."""
    return severity(table(spark, root, "documents"), table(spark, root, "labels").select("doc_id", F.col("toxic").alias("grade")))
