"""Score text quality from trusted good documents and unlabelled ones.

Only good documents need to be known.  The rest of the corpus is unlabelled: it holds good and bad texts, and the share
of good ones, the class prior, is estimated from the labels.  Training minimises the non-negative unbiased risk, in
which the loss of unlabelled texts as bad ones, less the part that good texts account for, may not fall below zero.
The model is linear in the frequencies of a text's ASCII characters and a few measures of its words.  Texts in scripts
that the labelled documents lack are judged by their signs and repetitions, not by their letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtrace.llm.frames import map_arrow, table
from curbtrace.llm.wordhash import SPACED, mix, words

#: Documents of each kind, good and unlabelled, from which the model is fitted.
TRAINING_DOCUMENTS = 10_000
GOOD_SCORE = 0.7

#: Words in a row whose repetition marks a repetitive text.
RUN_WORDS = 5
FEATURES = 133

_STEPS, _RATE, _DECAY = 800, 0.05, 1e-4
#: First bytes of Latin letters in UTF-8: A to Z, a to z, and those of U+00C0 to U+017F.
_LATIN = [*range(0x41, 0x5B), *range(0x61, 0x7B), 0xC3, 0xC4, 0xC5]
#: First bytes of all other characters but the signs of U+0080 to U+00BF and U+2000 to U+2FFF, and emoji.
_OTHER_LETTERS = [k for k in range(0xC6, 0xF0) if k != 0xE2]


def held_out(id_column: str) -> Column:
    """Documents whose labels are never learned from: a quarter, by the checksum of their id."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def measures(texts: pa.Array) -> np.ndarray:
    """A row of features for each whole text, and last the share of Latin letters among its letters; null is empty."""
    out = np.zeros((len(texts), FEATURES + 1), np.float32)
    for w in words(texts, SPACED):
        n = len(w.bounds) - 1
        rows = out[w.first : w.first + n]
        sizes, counts = np.diff(w.offsets), np.diff(w.bounds)
        table = np.bincount(np.repeat(np.arange(n) * 256, sizes) + w.data, minlength=n * 256).reshape(n, 256)
        continued = table[:, 0x80:0xC0].sum(axis=1)
        characters = np.maximum(sizes - continued, 1)
        rows[:, :128] = np.sqrt(table[:, :128] / characters[:, None])
        of = np.repeat(np.arange(n), counts)
        same = (w.hashes[1:] == w.hashes[:-1]) & (of[1:] == of[:-1])
        length = w.ends - w.starts
        per_word = lambda x, k=of: np.bincount(k, weights=x, minlength=n) / np.maximum(counts, 1)
        rows[:, 128] = per_word(same, of[1:]) if len(of) else 0
        rows[:, 129] = per_word(length == 1)
        rows[:, 130] = _repeated(w.hashes, of, n)
        rows[:, 131] = counts == 0
        rows[:, 132] = np.sqrt((sizes - continued) / np.maximum(counts, 1))
        latin = table[:, _LATIN].sum(axis=1)
        letters = latin + table[:, _OTHER_LETTERS].sum(axis=1)
        rows[:, FEATURES] = np.where(letters > 0, latin / np.maximum(letters, 1), 1)
    return out


def _repeated(hashes: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    """Share of each text's runs of ``RUN_WORDS`` words that repeat an earlier one."""
    last = len(hashes) - RUN_WORDS + 1
    if last <= 0:
        return np.zeros(n)
    runs = np.zeros(last, np.uint64)
    for k in range(RUN_WORDS):
        runs = mix(runs + hashes[k : k + last].astype(np.uint64))
    whole = of[:last] == of[RUN_WORDS - 1 :]
    owner = of[:last][whole]
    order = np.lexsort((runs[whole], owner))
    runs, owner = runs[whole][order], owner[order]
    again = (runs[1:] == runs[:-1]) & (owner[1:] == owner[:-1])
    return np.bincount(owner[1:], weights=again, minlength=n) / np.maximum(np.bincount(owner, minlength=n), 1)


@dataclass(frozen=True)
class Model:
    """A linear model of the differences between a text's features and their means."""

    mean: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(differences(features, self.mean) @ self.weights + self.bias, -30, 30)))


def differences(features: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Features less their means.

    Other scripts have other letters, signs and word lengths.  That a text lacks those of Latin text counts only as far
    as its letters are Latin; too many signs, and repeated words, count in every script.
    """
    found, latin = features[:, :FEATURES] - mean, features[:, FEATURES:]
    found[:, :128] = np.where(found[:, :128] < 0, found[:, :128] * latin, found[:, :128])
    found[:, 132:] *= latin
    return found


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> Model:
    """The model that minimises the non-negative risk."""
    mean = np.concatenate([good, unlabelled])[:, :FEATURES].mean(axis=0, dtype=np.float64)
    good, unlabelled = differences(good, mean), differences(unlabelled, mean)
    spread = np.maximum(np.concatenate([good, unlabelled]).std(axis=0), 0.01)
    good, unlabelled = (np.hstack([x / spread, np.ones((len(x), 1))]) for x in (good, unlabelled))
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    weights, momentum, scale = np.zeros(good.shape[1]), 0.0, 0.0
    for step in range(1, _STEPS + 1):
        g, u = good @ weights, unlabelled @ weights
        bad_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, g).mean()
        bad_slope = sigmoid(u) @ unlabelled / len(u) - prior * sigmoid(g) @ good / len(g)
        # Below zero the risk is overfitted, and the step goes back up.
        slope = -prior * sigmoid(-g) @ good / len(g) + bad_slope if bad_risk >= 0 else -bad_slope
        slope = slope + _DECAY * weights
        momentum, scale = 0.9 * momentum + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        weights = weights - _RATE * (momentum / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return Model(mean, weights[:-1] / spread, float(weights[-1]))


def _sample(ids: DataFrame) -> DataFrame:
    """A bounded random choice of ids, the same in each run."""
    return ids.where("id is not null").orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS)


def trained(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Model:
    """The model for ``docs``, from labels (doc_id, quality) that aren't held out."""
    known = labels.where(~held_out("doc_id")).select(F.col("doc_id").alias("id"), "quality")
    prior = known.agg(F.avg(F.col("quality").cast("double"))).first()[0] or 0.0
    own = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    good = _sample(known.where("quality = 1").select("id").distinct()).withColumn("good", F.lit(True))
    rest = _sample(own.where(~held_out("id")).select("id")).withColumn("good", F.lit(False))
    # At most twice TRAINING_DOCUMENTS ids are broadcast, and as many feature rows collected.
    chosen = own.join(F.broadcast(good.union(rest)), "id").select("good", "text")
    run = lambda batch: {"good": batch["good"], "features": pa.array([x.tobytes() for x in measures(batch["text"])], pa.binary())}
    rows = map_arrow(chosen, run, "good boolean, features binary").toArrow()
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(len(rows), FEATURES + 1)
    is_good = rows["good"].to_numpy().astype(bool)
    if not is_good.any() or is_good.all():
        return Model(np.zeros(FEATURES), np.zeros(FEATURES), 30.0)
    return fit(features[is_good], features[~is_good], prior)


def scored(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, score) and the columns ``keep`` of each document; the score is near 1 for good texts.

    Empty and null texts are scored like others.  Without labels of good documents every text scores 1.
    """
    model = trained(docs, labels, id_column, text_column)
    names = list(dict.fromkeys([id_column, *keep]))
    rows = docs.select(*(F.col(c).alias(f"c{k}") for k, c in enumerate(names)), F.col(text_column).alias("text"))

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        yield {c: batch[c] for c in batch.schema.names if c != "text"} | {"score": model.scores(measures(batch["text"]))}

    kinds = ", ".join(f"c{k} {docs.schema[c].dataType.simpleString()}" for k, c in enumerate(names))
    return map_arrow(rows, run, f"{kinds}, score double").toDF(*names, "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of the documents table."""
    found = scored(table(spark, root, "documents"), table(spark, root, "labels"))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
