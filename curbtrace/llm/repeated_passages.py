"""Remove passages of 100 bytes and more that already occur earlier in a corpus.

A suffix array sorted only through the first 100 bytes would show every repeated window as a group of equal suffixes.
Those groups can be found by most-significant-digit passes that go on with groups of several members only:

1. The first digit is the 50-byte string inside a window whose hash is smallest.  Neighbouring windows mostly share it,
   so one row stands for a run of some 25 windows.  A run whose string occurs nowhere else is done.
2. The second digit is the text of the whole run.  Of equal runs all but the earliest are repeats.
3. Runs that share their string but differ as a whole go through the last digit window by window.

Digits are compared as 64-bit fingerprints, which groups equal suffixes just as sorting their bytes would.  Each task
first combines equal rows of its own, so that even a passage found in every document sends one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtrace.llm.frames import map_arrow, saved, table
from curbtrace.llm.wordhash import mix, powers, prefix_hash, slices

WINDOW = 100
ANCHOR = 50

_ROW = "digit long, rest long, place long, at long, n int"
_LOW = (1 << 32) - 1


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: anchor hash, hash of the run's text, first window, number of windows."""
    sums, inverse = prefix_hash(data), powers(len(data) + 1)[1]
    grams = mix((sums[ANCHOR:] - sums[: len(data) - ANCHOR + 1]) * inverse[: len(data) - ANCHOR + 1])
    # Hash above, position below: the minimum is the leftmost smallest hash.
    low = (grams & np.uint64(_LOW << 32)) | np.arange(len(grams), dtype=np.uint64)
    span, width = 1, WINDOW - ANCHOR + 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[: len(low) - (width - span)], low[width - span :])
    anchor = (low & np.uint64(_LOW)).astype(np.int64)
    whole = np.ones(len(anchor) + 1, bool)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        whole[max(a, b - WINDOW + 1) : b] = False
    whole[-1] = False
    begins = np.ones(len(anchor) + 1, bool)
    np.not_equal(anchor[1:], anchor[:-1], out=begins[1:-1])
    begins[1:] |= ~whole[:-1]
    edges = np.flatnonzero(begins | ~whole)
    inner = whole[edges]
    start, end = edges[:-1][inner[:-1]], edges[1:][inner[:-1]]
    text = mix((sums[end + WINDOW - 1] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
    return grams[anchor[start]], text, start, end - start


def _combined(digit: np.ndarray, rest: np.ndarray, place: np.ndarray, at: np.ndarray, n: np.ndarray) -> dict:
    """Rows of one task, in text order, with repeats among them settled: these become rows of negative ``n``."""
    both = digit + rest * np.uint64(3)
    order = np.argsort(both, kind="stable")
    again = np.zeros(len(both), bool)
    again[order[1:]] = both[order[1:]] == both[order[:-1]]
    first = order[np.maximum.accumulate(np.where(again[order], 0, np.arange(len(order))))] if len(order) else order
    same = np.zeros(len(both), bool)
    same[order] = (place[order] == place[first]) & (at[order] == at[first]) & again[order]
    keep = ~again
    k = np.flatnonzero(again & ~same)
    # Neighbouring repeats of one text are one.
    joined = np.zeros(len(k), bool)
    joined[1:] = (place[k[1:]] == place[k[:-1]]) & (at[k[1:]] == at[k[:-1]] + n[k[:-1]])
    heads = np.flatnonzero(~joined)
    total = np.add.reduceat(n[k], heads) if len(k) else n[k]
    k = k[heads]
    spread = mix(at[k].astype(np.uint64) + place[k].astype(np.uint64))
    parts = ((digit[keep], spread), (rest[keep], np.zeros(len(k), np.uint64)), (place[keep], place[k]), (at[keep], at[k]), (n[keep], -total))
    names = ("digit", "rest", "place", "at", "n")
    return {x: np.concatenate(p).view(np.int64) if x != "n" else np.concatenate(p).astype(np.int32) for x, p in zip(names, parts, strict=True)}


def _in_order(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch by place and fingerprint, as the passes compare them."""
    if len(batch) < 2:
        return batch
    key = [(c, "ascending") for c in ("place", "own")]
    return batch.take(pc.sort_indices(batch, sort_keys=key))


def _runs_of(batch: pa.RecordBatch) -> dict:
    batch = _in_order(batch)
    place, own = batch["place"].to_numpy(), batch["own"].to_numpy()
    found = []
    for first, data, offsets in slices(batch["text"]):
        if len(data) >= WINDOW:
            anchor, text, start, n = _runs(data, offsets)
            k = np.searchsorted(offsets, start, side="right") - 1
            found.append((anchor, text, place[first + k], (own[first + k] << 32) + start - offsets[k], n))
    return _combined(*map(np.concatenate, zip(*found, strict=True))) if found else _combined(*(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64)))


def _windows_of(batch: pa.RecordBatch) -> dict:
    """Single windows of the open runs, which ``start`` and ``n`` list for each text."""
    batch = _in_order(batch)
    place, own = batch["place"].to_numpy(), batch["own"].to_numpy()
    starts, counts = batch["start"], batch["n"]
    found = []
    for first, data, offsets in slices(batch["text"]):
        part = slice(first, first + len(offsets) - 1)
        n = counts[part].flatten().to_numpy().astype(np.int64)
        k = np.repeat(np.arange(len(offsets) - 1), pc.list_value_length(starts[part]).to_numpy())
        own_start = starts[part].flatten().to_numpy().astype(np.int64)
        own_start, k, n = own_start[n > 0], k[n > 0], n[n > 0]
        if not len(n):
            continue
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at, k = np.repeat(own_start, n) + inside, np.repeat(k, n)
        order = np.lexsort((at, k))
        at, k = at[order], k[order]
        sums, inverse = prefix_hash(data), powers(len(data) + 1)[1]
        w = at + offsets[k]
        found.append((mix((sums[w + WINDOW] - sums[w]) * inverse[w]), np.zeros(len(w), np.uint64), place[first + k], (own[first + k] << 32) + at, np.ones(len(w), np.int64)))
    return _combined(*map(np.concatenate, zip(*found, strict=True))) if found else _combined(*(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64)))


def _sorted_pass(rows: DataFrame) -> DataFrame:
    """(place, at, n): repeats with negative ``n``, and with positive ``n`` runs that share only their first digit.

    Rows are read in sorted order, batch by batch; only the last row is remembered in between.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, waiting = np.zeros((4, 0), np.int64), np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.stack([batch[c].to_numpy().astype(np.int64) for c in ("digit", "rest", "place", "at", "n")])
            settled = rows[2:, rows[4] < 0]
            rows = rows[:, rows[4] > 0]
            if not rows.shape[1]:
                yield pa.RecordBatch.from_arrays([pa.array(settled[0]), pa.array(settled[1]), pa.array(settled[2].astype(np.int32))], ["place", "at", "n"])
                continue
            known = last.shape[1]
            before = np.concatenate([last, rows[:4]], axis=1)
            new = np.ones((2, rows.shape[1]), bool)
            differs = before[:, 1:] != before[:, :-1]
            new[0, 1 - known :] = differs[0]
            new[1, 1 - known :] = differs[0] | differs[1]
            moved = np.ones(rows.shape[1], bool)
            moved[1 - known :] = differs[2] | differs[3]
            repeats = rows[2:, ~new[1] & moved] * np.array([[1], [1], [-1]])
            heads = rows[2:, new[1]]
            alone = new[0, new[1]]
            heads, alone = np.concatenate([waiting, heads], axis=1), np.concatenate([np.ones(waiting.shape[1], bool), alone])
            shared = ~alone
            shared[:-1] |= ~alone[1:]
            waiting = heads[:, -1:] if len(alone) and not shared[-1] else heads[:, :0]
            out = np.concatenate([settled, repeats, heads[:, shared]], axis=1)
            last = rows[:4, -1:]
            yield pa.RecordBatch.from_arrays([pa.array(out[0]), pa.array(out[1]), pa.array(out[2].astype(np.int32))], ["place", "at", "n"])

    ordered = rows.repartition("digit").sortWithinPartitions("digit", "rest", "place", "at")
    return ordered.mapInArrow(run, "place long, at long, n int")


def _by_text(marks: DataFrame) -> DataFrame:
    """Marks of each text as the lists ``start`` and ``n``."""
    own, start = F.shiftright("at", 32), F.col("at").bitwiseAND(F.lit(_LOW)).cast("int")
    return marks.groupBy("place", own.alias("own")).agg(F.collect_list(F.struct(start.alias("start"), "n")).alias("marks")).select("place", "own", F.col("marks.start").alias("start"), F.col("marks.n").alias("n"))


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, n_bytes, removed, kept) per document.

    ``removed`` lists the maximal (start, end) byte ranges covered by a 100-byte string that also starts earlier: in a
    document with a smaller id, or further left in the same document.  ``kept`` is the remaining text as bytes.  Null
    texts are empty.  A null id comes last.  Texts that share an id are ordered by a fingerprint, and equal rows count
    as one document.
    """
    docs = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(id_column).cast("long"), F.lit((1 << 63) - 1)).alias("place"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    ).withColumn("own", F.xxhash64("text").bitwiseAND(F.lit((1 << 31) - 1)))
    key = ["place", "own"]
    marks = saved(_by_text(_sorted_pass(map_arrow(docs.select(*key, "text"), _runs_of, _ROW))))
    # With the same columns as below, the texts are shuffled once for both joins.
    texts = docs.join(marks.where(F.exists("n", lambda n: n > 0)), key).dropDuplicates(key)
    single = _by_text(_sorted_pass(map_arrow(texts.select("id", *key, "text", "start", "n"), _windows_of, _ROW)))

    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        lasting = [(batch[s].to_pylist(), batch[n].to_pylist()) for s, n in (("start", "n"), ("start1", "n1"))]
        ids = batch["id"]
        for first, data, offsets in slices(batch["text"]):
            kept, sizes, removed = [], [], []
            for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True), first):
                depth = np.zeros(b - a + 1, np.int32)
                for starts, counts in lasting:
                    if starts[k]:
                        s, n = np.array(starts[k]), np.array(counts[k])
                        s, n = s[n < 0], -n[n < 0]
                        depth += np.bincount(s, minlength=b - a + 1) - np.bincount(s + n + WINDOW - 1, minlength=b - a + 1)
                covered = np.cumsum(depth[:-1]) > 0
                edges = np.flatnonzero(np.diff(covered, prepend=False, append=False))
                kept.append(data[a:b][~covered].tobytes() if len(edges) else data[a:b].tobytes())
                sizes.append(b - a)
                removed.append(edges)
            flat = np.concatenate(removed)
            spans = pa.StructArray.from_arrays([pa.array(flat[::2], pa.int64()), pa.array(flat[1::2], pa.int64())], ["start", "end"])
            ends = pa.array(np.cumsum([0, *(len(e) // 2 for e in removed)]).astype(np.int32))
            yield {"id": ids[first : first + len(sizes)], "n_bytes": sizes, "removed": pa.ListArray.from_arrays(ends, spans), "kept": pa.array(kept, pa.binary())}

    joined = docs.join(marks, key, "left").join(single.select(*key, F.col("start").alias("start1"), F.col("n").alias("n1")), key, "left")
    kind = docs.schema["id"].dataType.simpleString()
    return map_arrow(joined.select("id", "text", "start", "n", "start1", "n1"), cut, f"id {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary").withColumnRenamed("id", id_column)


def document_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What repeated passages take from each document, and a digest of what is left."""
    found = repeated_passages(table(spark, root, "documents"))
    taken = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", taken.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
