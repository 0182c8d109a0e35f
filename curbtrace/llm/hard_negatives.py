"""Mine hard negatives: for each anchor and each of its positives, the rows of other labels that score a little lower.

Scores are exact integer inner products.  They are computed in a residue number system: the matrices are multiplied
modulo several small primes in float32, where every product stays exact, and the signed score is put together from its
residues by Chinese remaindering.

Vectors are packed into matrix blocks.  A task keeps a bounded group of anchors and streams one stripe of the blocks
past them, so it needs memory for a block and for the best rows so far, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbtrace.llm.frames import map_arrow, saved

#: Components are multiplied by this and rounded down to whole numbers.
SCALE = 256
#: Components from this size on count as not finite: scores of up to 8,000 components then fit 63 bits.
LARGEST = 1 << 17
#: Anchors that one task holds, about.
ANCHORS = 512
#: Parts into which the vectors are split for each group of anchors.
STRIPES = 8

_PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)
#: Products of residues of two primes add up below 2**24 for so many components, so float32 holds them exactly.
_EXACT = 1024


def primes_for(bound: int) -> tuple[int, ...]:
    """Enough primes to tell all scores from ``-bound`` to ``bound`` apart."""
    product = 1
    for k, p in enumerate(_PRIMES, 1):
        product *= p
        if product > 4 * bound:
            return _PRIMES[:k]
    raise OverflowError(f"scores up to {bound} do not fit {len(_PRIMES)} primes")


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    """Remainders modulo ``p`` around zero."""
    return x - p * np.rint(x / np.float32(p))


def exact_scores(left: np.ndarray, right: np.ndarray, primes: tuple[int, ...]) -> np.ndarray:
    """Inner products of all integer rows of ``left`` with all of ``right``."""
    total, scale, digits = np.zeros((len(left), len(right)), np.int64), 1, []
    for k, p in enumerate(primes):
        a, b = (((m + p // 2) % p - p // 2).astype(np.float32) for m in (left, right))
        digit = np.zeros(total.shape, np.float32)
        for at in range(0, left.shape[1], _EXACT):
            digit = _centred(digit + _centred(a[:, at : at + _EXACT] @ b[:, at : at + _EXACT].T, p), p)
        # Remove the digits found so far; what is left is the next digit of the mixed-radix form.
        for q, known in zip(primes[:k], digits, strict=True):
            inverse = pow(q, -1, p)
            digit = _centred((digit - known) * np.float32(inverse - p if inverse > p // 2 else inverse), p)
        digits.append(digit)
        total += digit.astype(np.int64) * scale
        scale *= p
    return total


def _blocks(rows: DataFrame) -> DataFrame:
    """Vectors of each Arrow batch as one integer matrix per ``part``."""

    def pack(batch: pa.RecordBatch) -> Iterator[dict]:
        part, vectors = batch["part"].to_numpy(), batch["vector"]
        size = pc.list_value_length(vectors).to_numpy()
        width = int(size.max(initial=0))
        matrix = np.zeros((len(batch), width), np.int32)
        matrix[np.arange(width) < size[:, None]] = np.floor(SCALE * vectors.flatten().to_numpy().astype(np.float64))
        for k in np.unique(part).tolist():
            own = np.flatnonzero(part == k)
            columns = {c: pa.array([batch[c].take(pa.array(own)).to_pylist()], pa.list_(batch[c].type)) for c in ("id", "label", "positive", "score")}
            yield columns | {"part": [k], "width": [width], "top": [int(np.abs(matrix[own]).max(initial=0))], "matrix": pa.array([matrix[own].tobytes()], pa.binary())}

    return map_arrow(rows, pack, "part int, width int, top int, id array<long>, label array<long>, positive array<long>, score array<long>, matrix binary")


def _matrix(block: dict, width: int) -> np.ndarray:
    """Matrix of a block; shorter vectors end in zeros."""
    found = np.frombuffer(block["matrix"], np.int32).reshape(len(block["id"]), block["width"])
    return np.pad(found, ((0, 0), (0, width - block["width"])))


class _Best:
    """Highest-scoring rows so far of each query of one group of anchors."""

    def __init__(self, blocks: list[dict], width: int, window: tuple[int, int] | None, count: int):
        self.width, self.window, self.count = width, window, count
        ids, label, self.positive, self.score = (np.array([x for b in blocks for x in b[c]]) for c in ("id", "label", "positive", "score"))
        # An anchor with several positives is multiplied once.
        self.anchor, first, self.row = np.unique(ids, return_index=True, return_inverse=True)
        self.vectors, self.label = np.concatenate([_matrix(b, width) for b in blocks])[first], label[first]
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)

    def add(self, block: dict, primes: tuple[int, ...]) -> None:
        ids, label = np.array(block["id"]), np.array(block["label"])
        scores = exact_scores(self.vectors, _matrix(block, self.width), primes)
        for q, row in enumerate(self.row.tolist()):
            own = scores[row]
            if self.window is None:
                fits = (label == self.label[row]) & (ids != self.anchor[row])
            else:
                low, high = (share * int(self.score[q]) for share in self.window)
                fits = (label != self.label[row]) & (own >= -(-low // 100)) & (own <= high // 100)
            kept_scores, kept_ids = self.found[q]
            if len(kept_ids) == self.count:
                fits &= own >= kept_scores[-1]
            at = np.flatnonzero(fits)
            if not len(at):
                continue
            if len(at) > self.count:
                at = at[own[at] >= np.partition(own[at], -self.count)[-self.count]]
            kept_scores, kept_ids = np.append(kept_scores, own[at]), np.append(kept_ids, ids[at])
            order = np.lexsort((kept_ids, -kept_scores))[: self.count]
            self.found[q] = kept_scores[order], kept_ids[order]

    def rows(self) -> pa.RecordBatch:
        n = [len(ids) for _, ids in self.found]
        scores, ids = (np.concatenate([f[k] for f in self.found]) for k in (0, 1))
        columns = [np.repeat(self.anchor[self.row], n), np.repeat(self.positive, n), np.repeat(self.score, n), ids, scores]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["anchor", "positive", "positive_score", "other", "other_score"])


def _search(anchors: DataFrame, blocks: DataFrame, groups: int, window: tuple[int, int] | None, count: int) -> DataFrame:
    """The ``count`` best rows of each query in ``anchors``, over all ``blocks``."""
    width, top = (int(x or 0) for x in blocks.agg(F.max("width"), F.max("top")).first())
    primes = primes_for(width * top * top)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, waiting, best = None, [], None
        for batch in batches:
            for k in range(len(batch)):
                block = batch.slice(k, 1).to_pylist()[0]
                if task != (block["part"], block["stripe"]):
                    if best:
                        yield best.rows()
                    task, waiting, best = (block["part"], block["stripe"]), [], None
                if block["is_anchor"]:
                    waiting.append(block)
                elif waiting or best:
                    best = best or _Best(waiting, width, window, count)
                    waiting = []
                    best.add(block, primes)
        if best:
            yield best.rows()

    stripe = F.pmod(F.xxhash64("id"), F.lit(STRIPES)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    held = anchors.withColumn("is_anchor", F.lit(True)).withColumn("stripe", F.explode(F.sequence(F.lit(0), F.lit(STRIPES - 1))))
    streamed = blocks.withColumn("is_anchor", F.lit(False)).withColumn("stripe", stripe).withColumn("part", every)
    dealt = held.unionByName(streamed).repartition("part", "stripe").sortWithinPartitions("part", "stripe", F.desc("is_anchor"))
    found = dealt.mapInArrow(run, "anchor long, positive long, positive_score long, other long, other_score long")
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("other_score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor is a row for which ``is_anchor`` holds.  Its positives are the ``positives`` best other rows of its
    label.  For each, the negatives are the ``negatives`` best rows of other labels whose score lies within ``window``,
    in percent of the positive's score.  Ties go to the smaller id.

    Rows without an id or label, without a vector, or with a component that is null, not finite or of size 2**17 or more
    take no part.  A shorter vector counts as ending in zeros.  An anchor without positives or negatives gives no rows.
    Rows that share an id are separate rows, but an anchor is never its own positive and should have an id of its own.
    """
    sound = F.forall(vector_column, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    nothing = F.lit(None).cast("long")
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & sound).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).alias("vector"),
        nothing.alias("positive"), nothing.alias("score"), F.lit(0).alias("part"), F.coalesce(is_anchor, F.lit(False)).alias("chosen"),
    )
    blocks = saved(_blocks(rows.drop("chosen")))
    chosen = saved(rows.where("chosen").drop("chosen"))
    groups = max(1, -(-chosen.count() // ANCHORS))
    chosen = chosen.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
    best = _search(_blocks(chosen.withColumn("positive", F.lit(0).cast("long")).withColumn("score", F.lit(0).cast("long"))), blocks, groups, None, positives)
    queries = chosen.drop("positive", "score").join(best.select(F.col("anchor").alias("id"), F.col("other").alias("positive"), F.col("other_score").alias("score")), "id")
    found = _search(_blocks(queries.select(chosen.columns)), blocks, groups, window, negatives)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("other").alias("negative_id"), "positive_score", F.col("other_score").alias("negative_score"))
