"""Find benchmark passages in training documents with a word-level FM-index.

Benchmark items become phrases of 13 consecutive words.  Each task indexes the documents it reads: a suffix array gives
the Burrows-Wheeler transform, a wavelet matrix answers rank queries over it, and all phrases are searched backwards at
once.  Occurrences are located by walking to sampled suffix positions and merged into spans.  Only stretches of words
that all occur in some phrase, and that are long enough to hold one, enter the index; nothing else can match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtrace.llm.frames import lists, map_arrow, table
from curbtrace.llm.wordhash import ALNUM, words

PHRASE_WORDS = 13
#: A document is contaminated if at least one word in so many lies in a benchmark phrase.
CONTAMINATED_SHARE = 20
#: Benchmark words that are broadcast and searched together; a larger benchmark takes several passes.
BLOCK_WORDS = 2_000_000

_SAMPLE = 16


class WordIndex:
    """FM-index of a sequence of symbols; 0 and 1 are reserved for its end and for breaks between texts."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        text = np.append(symbols, 0)
        suffixes = _suffix_array(text)
        self.last = text[suffixes - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=alphabet))])[:-1]
        self.levels = []
        rest = self.last
        for bit in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            ones = (rest >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(rest) - int(ones.sum())))
            rest = np.concatenate([rest[~ones], rest[ones]])
        self.sampled = suffixes % _SAMPLE == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = suffixes[self.sampled]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs among the first ``row`` entries of the transform."""
        low = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit & 1).astype(bool)
            low, row = (np.where(up, zeros + ones[x], x - ones[x]) for x in (low, row))
        return row - low

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix rows from and to which each phrase, aligned right in its row, is a prefix."""
        start, end = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for k in range(1, phrases.shape[1] + 1):
            on = np.flatnonzero((lengths >= k) & (end > start))
            symbol = phrases[on, -k]
            start[on], end[on] = (self.before[symbol] + self.rank(symbol, x[on]) for x in (start, end))
        return start, np.maximum(start, end)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows."""
        rows, steps, going = rows.copy(), np.zeros(len(rows), np.int64), np.arange(len(rows))
        while len(going := going[~self.sampled[rows[going]]]):
            symbol = self.last[rows[going]]
            rows[going] = self.before[symbol] + self.rank(symbol, rows[going])
            steps[going] += 1
        return self.samples[self.sample_rank[rows]] + steps


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the sorted suffixes, by doubling the compared length until all differ."""
    order = np.argsort(text, kind="stable")
    rank = np.empty(len(text), np.int64)
    key, length = text.astype(np.int64), 1
    while True:
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        if rank[order[-1]] == len(text) - 1:
            return order
        after = np.zeros(len(text), np.int64)
        after[:-length] = rank[length:] + 1
        key = rank * (len(text) + 1) + after
        order = np.argsort(key, kind="stable")
        length *= 2


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases of benchmark items, as symbols from 2 on that stand for the sorted word hashes."""

    vocabulary: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    #: Items of phrase p: ``items[bounds[p]:bounds[p + 1]]``.
    items: np.ndarray
    bounds: np.ndarray

    def __post_init__(self):
        likely = np.zeros(1 << 16, bool)
        likely[self.vocabulary >> np.uint64(48)] = True
        object.__setattr__(self, "likely", likely)


def phrases_of(item_ids: np.ndarray, texts: pa.Array) -> Phrases:
    """Phrases of 13 words of each item; a shorter item is one phrase."""
    found = list(words(texts, ALNUM))
    hashes = np.concatenate([w.hashes for w in found])
    vocabulary, symbols = np.unique(hashes, return_inverse=True)
    rows, lengths, items, at = [], [], [], 0
    for w in found:
        for k, (a, b) in enumerate(zip(w.bounds[:-1].tolist(), w.bounds[1:].tolist(), strict=True), w.first):
            own = symbols[at + a : at + b] + 2
            if 0 < len(own) < PHRASE_WORDS:
                rows.append(np.pad(own, (PHRASE_WORDS - len(own), 0))[None])
            elif len(own):
                rows.append(np.lib.stride_tricks.sliding_window_view(own, PHRASE_WORDS))
            else:
                continue
            lengths += [min(len(own), PHRASE_WORDS)] * len(rows[-1])
            items += [item_ids[k]] * len(rows[-1])
        at += len(w.hashes)
    every = np.concatenate(rows) if rows else np.zeros((0, PHRASE_WORDS), np.int64)
    distinct, which = np.unique(every, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), np.array(items, np.int64)], axis=1), axis=0)
    size = np.zeros(len(distinct), np.int64)
    size[which.ravel()] = lengths
    return Phrases(vocabulary, distinct, size, pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)))


def _stretches(hashes: np.ndarray, owner: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Positions and symbols of the words in stretches that could hold a phrase."""
    maybe = np.flatnonzero(phrases.likely[hashes >> np.uint64(48)])
    symbol = np.minimum(np.searchsorted(phrases.vocabulary, hashes[maybe]), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[symbol] == hashes[maybe]
    at, symbol = maybe[known], symbol[known]
    if not len(at):
        return at, symbol
    heads = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (owner[at[1:]] != owner[at[:-1]])]))
    length = np.diff(np.append(heads, len(at)))
    enough = np.repeat(length >= phrases.lengths.min(), length)
    return at[enough], symbol[enough] + 2


def _hits(found: list, phrases: Phrases, n_texts: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Word spans (flat starts and ends) and item ids that the phrases have in each text."""
    spans, items = [np.zeros(0, np.int64)] * n_texts, [np.zeros(0, np.int64)] * n_texts
    owner, place, symbol = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 3
    if not len(owner):
        return spans, items
    breaks = np.flatnonzero((np.diff(place) != 1) | (np.diff(owner) != 0)) + 1
    owner, place, symbol = (np.insert(x, breaks, fill) for x, fill in ((owner, -1), (place, -1), (symbol, 1)))
    index = WordIndex(symbol, len(phrases.vocabulary) + 2)
    start, end = index.search(phrases.symbols, phrases.lengths)
    count = end - start
    phrase = np.repeat(np.arange(len(count)), count)
    at = index.locate(np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(start, count))
    size = len(symbol) + 1
    depth = np.bincount(at, minlength=size) - np.bincount(at + phrases.lengths[phrase], minlength=size)
    edges = np.flatnonzero(np.diff(np.cumsum(depth) > 0, prepend=False))
    begins, ends = edges[::2], edges[1::2]
    for k, a, b in zip(owner[begins].tolist(), place[begins].tolist(), (place[ends - 1] + 1).tolist(), strict=True):
        spans[k] = np.append(spans[k], [a, b])
    pairs = np.unique(np.stack([owner[at], phrase], axis=1), axis=0)
    for k in np.unique(pairs[:, 0]).tolist():
        own = pairs[np.searchsorted(pairs[:, 0], k) : np.searchsorted(pairs[:, 0], k, side="right"), 1]
        items[k] = np.unique(np.concatenate([phrases.items[phrases.bounds[p] : phrases.bounds[p + 1]] for p in own]))
    return spans, items


def _blocks(benchmark: DataFrame) -> Iterator[Phrases]:
    """The benchmark's phrases, a bounded number of words at a time."""
    ids, texts, size = [], [], 0
    for item, text in benchmark.toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text) // 2 + 1
        if size >= BLOCK_WORDS:
            yield phrases_of(np.array(ids), pa.array(texts, pa.large_string()))
            ids, texts, size = [], [], 0
    if ids:
        yield phrases_of(np.array(ids), pa.array(texts, pa.large_string()))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, n_words, spans, items) per document.

    ``benchmark`` has the columns item_id and text.  Words are runs of ASCII letters, ASCII digits and non-ASCII
    characters, A-Z read as a-z.  ``spans`` lists the maximal (start, end) word ranges inside benchmark phrases,
    ``items`` the sorted distinct ids of the items they come from.  Null texts have no words; items without an id or
    words are never found.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, row long, n_words long, spans array<long>, items array<long>"
    queries = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    context = docs.sparkSession.sparkContext

    def search(phrases) -> DataFrame:
        def run(batch: pa.RecordBatch) -> dict:
            value, found = phrases.value, []
            n_words = np.zeros(len(batch), np.int64)
            for w in words(batch["text"], ALNUM):
                counts = np.diff(w.bounds)
                n_words[w.first : w.first + len(counts)] = counts
                if len(value.lengths):
                    owner = np.repeat(np.arange(len(counts)), counts)
                    at, symbol = _stretches(w.hashes, owner, value)
                    found.append((owner[at] + w.first, at - w.bounds[owner[at]], symbol))
            spans, items = _hits(found, value, len(batch))
            return {"id": batch["id"], "row": batch["row"], "n_words": n_words, "spans": lists(spans, pa.int64()), "items": lists(items, pa.int64())}

        return map_arrow(docs.withColumn("row", F.monotonically_increasing_id()), run, schema)

    nothing = phrases_of(np.zeros(0, np.int64), pa.array([""], pa.large_string()))
    passes = [search(context.broadcast(p)) for p in _blocks(queries)] or [search(context.broadcast(nothing))]
    found = passes[0]
    if len(passes) > 1:
        merged = reduce(DataFrame.union, passes).groupBy("row").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        found = map_arrow(merged.select("id", "row", "n_words", "spans", "items"), _merge_spans, schema)
    pairs = F.transform(F.sequence(F.lit(0), F.size("spans").cast("int") - 2, F.lit(2)), lambda k: F.struct(F.get("spans", k).alias("start"), F.get("spans", k + 1).alias("end")))
    spans = F.when(F.size("spans") > 0, pairs).otherwise(F.array().cast("array<struct<start:long,end:long>>"))
    return found.select(F.col("id").alias(id_column), "n_words", spans.alias("spans"), "items")


def _merge_spans(batch: pa.RecordBatch) -> dict:
    """Overlapping spans of several passes joined."""
    out = []
    for flat in batch["spans"].to_pylist():
        merged = []
        for a, b in sorted(zip(flat[::2], flat[1::2], strict=True)):
            if merged and a <= merged[-1]:
                merged[-1] = max(merged[-1], b)
            else:
                merged += [a, b]
        out.append(np.array(merged, np.int64))
    return {c: batch[c] for c in ("id", "row", "n_words", "items")} | {"spans": lists(out, pa.int64())}


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``benchmark_passages`` with the number of words hit and the verdict: a twentieth of the words or more."""
    found = benchmark_passages(docs, benchmark)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.withColumn("n_hit", hit).withColumn("contaminated", (F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words")))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words and items found in each document."""
    found = contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), "contaminated")
