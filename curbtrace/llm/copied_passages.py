"""Remove passages of 50 words and more that a document with a smaller id already holds.

1. Each window of 50 words is known by its anchor, the 10-word string inside it whose hash is smallest.  Windows with
   equal words have equal anchors, and neighbouring windows mostly share theirs, so one row stands for a run of windows.
   Anchors that only one document has are done.
2. The remaining runs are dealt by their anchors into shards, equal runs once.  Each shard is indexed by an FM-index: its
   Burrows-Wheeler transform in a wavelet matrix of packed bits.  All runs are streamed backwards through the index, which
   keeps for each position the rows that begin with its next 50 words, and so the first document that has them.
3. Every document looks up its runs and drops the words of those windows that an earlier document has.

A passage in very many documents is one run and enters its shard once.  Where it meets each document's own text, the
runs all differ but may share an anchor; an anchor with too many different runs is replaced by the windows themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtrace.llm.frames import lists, map_arrow, saved, table, written
from curbtrace.llm.wordhash import EXACT, joined_words, mix, powers, words

WINDOW = 50
ANCHOR = 10
#: An anchor with more different runs than this, and than a millionth of all runs, is crowded.
CROWDED = 2000
#: Words indexed together, unless a single anchor has more.
SHARD_WORDS = 500_000

_LOW = np.uint64((1 << 32) - 1)


def _strings(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on."""
    sums = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        sums += hashes[k : k + len(sums)] * powers(k + 1)[0][k]
    return mix(sums)


def _runs(hashes: np.ndarray, bounds: np.ndarray, crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor, hash of the run's words, first window, number of windows."""
    grams = _strings(hashes, ANCHOR)
    # Hash above, position below: the minimum is the leftmost smallest hash.
    low = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
    span, width = 1, WINDOW - ANCHOR + 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    anchor = (np.minimum(low[: len(low) - (width - span)], low[width - span :]) & _LOW).astype(np.int64)
    text = np.searchsorted(bounds, np.arange(len(anchor)), side="right")
    whole = np.arange(len(anchor)) + WINDOW <= bounds[text]
    heads = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(text) != 0) | (np.diff(whole) != 0))[: len(anchor)])
    n = np.diff(np.append(heads, len(anchor)))[whole[heads]]
    heads = heads[whole[heads]]
    key = grams[anchor[heads]]
    if len(crowded):
        apart = np.isin(key, crowded)
        times = np.where(apart, n, 1)
        inside = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        heads, n, key, apart = np.repeat(heads, times) + inside, np.repeat(np.where(apart, 1, n), times), np.repeat(key, times), np.repeat(apart, times)
        key[apart] = _strings(hashes, WINDOW)[heads[apart]]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(len(hashes))[0])])
    run = mix((sums[heads + n + WINDOW - 1] - sums[heads]) * powers(len(hashes) + 1)[1][heads] + n.astype(np.uint64))
    return key, run, heads, n


def _run_rows(docs: DataFrame, crowded: np.ndarray) -> DataFrame:
    """One row (place, own, start, n, key, run) per run of windows of each document."""
    held = docs.sparkSession.sparkContext.broadcast(crowded)

    def find(batch: pa.RecordBatch) -> Iterator[dict]:
        place, own = batch["place"].to_numpy(), batch["own"].to_numpy()
        for w in words(batch["text"], EXACT):
            if len(w.hashes) >= WINDOW:
                key, run, start, n = _runs(w.hashes, w.bounds, held.value)
                text = np.searchsorted(w.bounds, start, side="right") - 1
                yield {"place": place[w.first + text], "own": own[w.first + text], "start": start - w.bounds[text], "n": n, "key": key.view(np.int64), "run": run.view(np.int64)}

    return map_arrow(docs.select("place", "own", "text"), find, "place long, own long, start int, n int, key long, run long")


class _Bits:
    """Packed bits that count the ones before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.pad(bits, (0, 64 + -len(bits) % 64)), bitorder="little")
        self.chunks = packed.view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.chunks), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def rank(self, at: np.ndarray) -> np.ndarray:
        chunk = at >> 6
        return self.before[chunk] + np.bitwise_count(self.chunks[chunk] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))


class PassageIndex:
    """FM-index of texts for patterns of up to ``depth`` symbols.

    ``symbols`` are numbers from 1 on, with a 0 after each text.  Suffixes are sorted through their first symbols only, so
    rows of one pattern stand together as long as the pattern is not longer.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        self.depth, rank, length = depth, symbols.astype(np.int64), 1
        while 2 * length < depth:
            rank, length = self._joined(rank, np.roll(rank, -length)), 2 * length
        # Two overlapping stretches make one of ``depth`` symbols.
        full, less = (self._joined(rank, np.roll(rank, length - size)) for size in (depth, depth - 1))
        self.rows = np.argsort(full, kind="stable")
        self.deep, self.shallow = (np.flatnonzero(np.diff(r[self.rows], prepend=-1)) for r in (full, less))
        self.group = np.cumsum(np.diff(full[self.rows], prepend=-1) != 0) - 1
        self.parent = np.cumsum(np.diff(less[self.rows], prepend=-1) != 0) - 1
        rest = symbols[self.rows - 1].astype(np.int64)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            ones = (rest >> bit & 1).astype(bool)
            self.levels.append((bit, _Bits(ones)))
            rest = np.concatenate([rest[~ones], rest[ones]])

    @staticmethod
    def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.unique(a * (int(b.max(initial=0)) + 1) + b, return_inverse=True)[1]

    def extend(self, symbol: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of each pattern with ``symbol`` put before it."""
        symbols, row, low = np.tile(symbol, 2), np.concatenate([start, end]), np.zeros(2 * len(symbol), np.int64)
        for bit, bits in self.levels:
            up = (symbols >> bit & 1).astype(bool)
            a, b = bits.rank(low), bits.rank(row)
            low, row = np.where(up, bits.zeros + a, low - a), np.where(up, bits.zeros + b, row - b)
        found = self.first[symbols] + row - low
        return found[: len(symbol)], found[len(symbol) :]

    def shorten(self, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of each pattern of ``depth`` symbols without its last one."""
        group = self.parent[start]
        return self.shallow[group], np.append(self.shallow, len(self.rows))[group + 1]


def first_holders(hashes: np.ndarray, bounds: np.ndarray, holder: np.ndarray, depth: int = WINDOW) -> np.ndarray:
    """For each word, the smallest holder of a text with the same ``depth`` words; -1 where a text has fewer left.

    Text k has the words ``bounds[k]`` to ``bounds[k + 1]`` and belongs to ``holder[k]``.
    """
    symbols = np.insert(np.unique(hashes, return_inverse=True)[1] + 1, bounds[1:], 0)
    index = PassageIndex(symbols, depth)
    size = np.diff(bounds)
    owner = np.repeat(np.arange(len(size)), size + 1)
    least = np.minimum.reduceat(holder[owner[index.rows]], index.deep)
    found = np.full(len(symbols), -1, np.int64)
    # All texts are read from their ends at once.
    at = bounds[1:] + np.arange(len(size)) - 1
    start, end = np.zeros(len(size), np.int64), np.full(len(size), len(symbols))
    for step in range(1, int(size.max(initial=0)) + 1):
        going = size >= step
        if not going.all():
            at, start, end, size = at[going], start[going], end[going], size[going]
        if step > depth:
            start, end = index.shorten(start)
        start, end = index.extend(symbols[at], start, end)
        if step >= depth:
            found[at] = least[index.group[start]]
        at = at - 1
    return found[symbols > 0]


def _shard_results(pieces: DataFrame) -> DataFrame:
    """(key, run, offset, n, first): for stretches of windows of each run, the first document that has them."""
    names = ["key", "run", "offset", "n", "first"]

    def index(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        shard = {c: pa.concat_arrays([p[c] for p in parts]) for c in ("key", "run", "place", "text")}
        # A document that is there several times sends its runs several times.
        once = np.sort(np.unique(shard["run"].to_numpy(), return_index=True)[1])
        shard = {c: x.take(pa.array(once)) for c, x in shard.items()}
        found = list(words(shard["text"], EXACT))
        hashes = np.concatenate([w.hashes for w in found])
        bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(w.bounds) for w in found]))])
        first = first_holders(hashes, bounds, shard["place"].to_numpy())
        text = np.repeat(np.arange(len(once)), np.diff(bounds))
        whole = np.arange(len(text)) + WINDOW <= bounds[text + 1]
        heads = np.flatnonzero(np.append(True, (np.diff(first) != 0) | (np.diff(text) != 0) | (np.diff(whole) != 0)))
        n = np.diff(np.append(heads, len(first)))[whole[heads]]
        heads = heads[whole[heads]]
        text = text[heads]
        columns = [shard["key"].to_numpy()[text], shard["run"].to_numpy()[text], (heads - bounds[text]).astype(np.int32), n.astype(np.int32), first[heads]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, last = [], 0, None
        for batch in batches:
            if not len(batch):
                continue
            key, at = batch["key"].to_numpy(), 0
            before = np.concatenate([[0], np.cumsum(batch["n"].to_numpy().astype(np.int64) + WINDOW)]).tolist()
            # Shards end where the anchor changes.
            for change in np.flatnonzero(np.append(key[0] != last, np.diff(key) != 0)).tolist():
                if size + before[change] - before[at] >= SHARD_WORDS:
                    yield index([*waiting, batch.slice(at, change - at)])
                    waiting, size, at = [], 0, change
            waiting.append(batch.slice(at))
            size, last = size + before[-1] - before[at], key[-1]
        if waiting:
            yield index(waiting)

    return pieces.repartition("key").sortWithinPartitions("key").mapInArrow(run, "key long, run long, offset int, n int, first long")


def _cut_pieces(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of each run in ``wanted``, from the document that it names."""
    by_text = wanted.groupBy("place", "own").agg(F.collect_list(F.struct("start", "n", "key", "run")).alias("runs"))
    joined = docs.join(by_text, ["place", "own"]).select("id", "place", "text", *(F.col(f"runs.{c}").alias(c) for c in ("start", "n", "key", "run")))

    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        place = batch["place"].to_numpy()
        for w in words(batch["text"], EXACT):
            part = slice(w.first, w.first + len(w.bounds) - 1)
            start, n, key, run = (batch[c][part].flatten().to_numpy() for c in ("start", "n", "key", "run"))
            text = np.repeat(np.arange(len(w.bounds) - 1), np.diff(batch["start"][part].offsets.to_numpy()))
            begin = w.bounds[text] + start
            data = w.data.tobytes()
            pieces = [data[a:b] for a, b in zip(w.starts[begin].tolist(), w.ends[begin + n + WINDOW - 2].tolist(), strict=True)]
            yield {"key": key, "run": run, "place": place[w.first + text], "n": n, "text": pa.array(pieces, pa.binary()).cast(pa.string())}

    return map_arrow(joined, cut, "key long, run long, place long, n int, text string")


def copied_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, n_words, removed, kept) per document.

    Words are runs of characters other than ASCII white space and compare as they are.  ``removed`` lists the maximal
    (start, end) word ranges covered by 50 words in a row that also occur in a document with a smaller id.  ``kept`` is
    the rest, joined by single spaces.  Null texts have no words.  Rows without an id come last, and rows that share an
    id, or have none, never take words from each other.
    """
    docs = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(id_column).cast("long"), F.lit((1 << 63) - 1)).alias("place"),
        F.xxhash64(text_column).alias("own"),
        F.col(text_column).alias("text"),
    )
    runs = written(_run_rows(docs, np.zeros(0, np.uint64)))

    def anchors() -> DataFrame:
        different = runs.groupBy("key", "run").agg(F.min("place").alias("low"), F.max("place").alias("high"))
        return different.groupBy("key").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.count("*").alias("runs")).where("low < high")

    shared = saved(anchors())
    crowded = [k for k, in shared.where(F.col("runs") > max(CROWDED, runs.count() // 1_000_000)).select("key").toLocalIterator()]
    if crowded:
        runs = written(_run_rows(docs, np.array(crowded, np.int64).view(np.uint64)))
        shared = saved(anchors())
    runs = written(runs.join(shared.select("key"), "key").select(*runs.columns))
    each = runs.groupBy("key", "run").agg(F.min(F.struct("place", "own", "start", "n")).alias("at")).select("key", "run", "at.*")
    found = _shard_results(_cut_pieces(docs, each))
    copied = runs.drop("n").join(found, ["key", "run"]).where("first < place")
    spans = copied.groupBy("place", "own").agg(F.collect_set(F.struct((F.col("start") + F.col("offset")).alias("start"), "n")).alias("spans"))

    def remove(batch: pa.RecordBatch) -> Iterator[dict]:
        for w in words(batch["text"], EXACT):
            part = slice(w.first, w.first + len(w.bounds) - 1)
            starts, counts = (batch[c][part] for c in ("start", "n"))
            sizes = pc.fill_null(pc.list_value_length(starts), 0).to_numpy()
            begin = np.repeat(w.bounds[:-1], sizes) + starts.flatten().to_numpy()
            end = begin + counts.flatten().to_numpy() + WINDOW - 1
            size = len(w.hashes) + 1
            gone = np.cumsum(np.bincount(begin, minlength=size) - np.bincount(end, minlength=size))[:-1] > 0
            removed = []
            for a, b in zip(w.bounds[:-1].tolist(), w.bounds[1:].tolist(), strict=True):
                removed.append(np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False)))
            yield {"id": batch["id"][part], "n_words": np.diff(w.bounds), "edges": lists(removed, pa.int64()), "kept": joined_words(w, ~gone).cast(pa.string())}

    joined = docs.join(spans, ["place", "own"], "left").select("id", "place", "text", F.col("spans.start").alias("start"), F.col("spans.n").alias("n"))
    kind = docs.schema["id"].dataType.simpleString()
    out = map_arrow(joined, remove, f"id {kind}, n_words long, edges array<long>, kept string")
    pairs = F.transform(F.sequence(F.lit(0), F.size("edges") - 2, F.lit(2)), lambda k: F.struct(F.get("edges", k).alias("start"), F.get("edges", k + 1).alias("end")))
    removed = F.when(F.size("edges") > 0, pairs).otherwise(F.array().cast("array<struct<start:long,end:long>>"))
    return out.select(F.col("id").alias(id_column), "n_words", removed.alias("removed"), "kept")


def document_copied_passages(spark: SparkSession, root: str) -> DataFrame:
    """What passages of earlier documents take from each document, and a digest of what is left."""
    found = copied_passages(table(spark, root, "documents"))
    taken = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_words", taken.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
