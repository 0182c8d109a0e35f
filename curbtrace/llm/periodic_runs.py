"""Find stretches of a text that repeat with a period, such as looping output or filler, and collapse them.

Every text gets a dictionary of basic factors: for each power-of-two length, equal stretches of that many words share a
name.  Within twice that length, the occurrences of a factor form arithmetic progressions.  The distance from a factor to
a later occurrence proposes a period; inside a progression, whose step shorter factors have already proposed, only its
last member needs to look further.  Each proposal is extended both ways with the dictionary, and equal runs are merged.

All texts are handled where they are read; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtrace.llm.frames import map_arrow
from curbtrace.llm.wordhash import EXACT, joined_words, mix, words

#: Shortest run, in words.
LEAST_WORDS = 12


def _proposals(key: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The dictionary of a sequence, and the (position, period) pairs that it proposes.

    Level k names the factors of 2**k words by position; a factor that occurs once has a negative name of its own.
    """
    n, length = len(key), 1
    place, levels, starts, periods = np.arange(n), [], [], []
    while len(place):
        order = np.argsort(key, kind="stable")
        key, place = key[order], place[order]
        new = np.append(True, key[1:] != key[:-1])
        again = ~(new & np.append(new[1:], True))
        name, place = np.cumsum(new)[again], place[again]
        names = -1 - np.arange(n + 1)
        names[place] = name
        levels.append(names)
        if not len(place):
            break
        # Ordered by name, then position; names are so far apart that a search never leaves its name.
        line = name * (3 * n + 1) + place
        gap = np.append(np.diff(line), 3 * n)
        open_ended = np.flatnonzero((2 * gap > length) & (gap < 2 * length))
        low = np.searchsorted(line, line[open_ended] + length)
        count = np.searchsorted(line, line[open_ended] + 2 * length) - low
        first = np.repeat(open_ended, count)
        second = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        starts.append(place[first])
        periods.append(place[second] - place[first])
        place = np.sort(place)
        place = place[place + length < n]
        place = place[names[place + length] >= 0]
        key = names[place] * (n + 1) + names[place + length]
        length *= 2
    return levels, np.concatenate([np.zeros(0, np.int64), *starts]), np.concatenate([np.zeros(0, np.int64), *periods])


def _agreement(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: bool) -> np.ndarray:
    """How many words after (or before) the positions ``a`` and ``b`` > ``a`` agree."""
    found = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        if backwards:
            x, y = a - found - (1 << k), b - found - (1 << k)
            same = (x >= 0) & (levels[k][np.maximum(x, 0)] == levels[k][np.maximum(y, 0)])
        else:
            same = levels[k][a + found] == levels[k][b + found]
        found += same.astype(np.int64) << k
    return found


def maximal_runs(key: np.ndarray, least: int) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence, by start, then period."""
    levels, at, period = _proposals(key)
    # Neighbouring positions that propose the same period lie in the same run.
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    head = np.append(True, (np.diff(at) != 1) | (np.diff(period) != 0))[: len(at)]
    at, period = at[head], period[head]
    start = at - _agreement(levels, at, at + period, True)
    length = at + period + _agreement(levels, at, at + period, False) - start
    runs = np.stack([start, length, period], axis=1)[length >= np.maximum(least, 2 * period)]
    # Multiples of a run's period cover the same words.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, n_words, runs, collapsed) per document.

    Words are runs of characters other than ASCII white space.  ``runs`` lists, by start and period, each stretch
    (start, length, period) of ``least`` words or more that holds its smallest period at least twice and that no
    neighbouring word extends.  ``collapsed`` is the text, joined by single spaces, without the words that a run repeats
    after its first period.  Null texts and texts without words have no runs and collapse to an empty text.  Every row
    counts by itself, whatever its id.
    """

    def find(batch: pa.RecordBatch) -> Iterator[dict]:
        for w in words(batch["text"], EXACT):
            n = np.diff(w.bounds)
            owner = np.repeat(np.arange(len(n)), n)
            # Words of different texts never match, so all texts of a slice make one sequence.
            runs = maximal_runs(mix(w.hashes + mix(owner.astype(np.uint64) + np.uint64(1))), least)
            start, length, period = runs.T
            depth = np.bincount(start + period, minlength=len(owner) + 1) - np.bincount(start + length, minlength=len(owner) + 1)
            fields = pa.StructArray.from_arrays([pa.array(start - w.bounds[owner[start]]), pa.array(length), pa.array(period)], ["start", "length", "period"])
            yield {
                "id": batch["id"][w.first : w.first + len(n)],
                "n_words": n,
                "runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(start, w.bounds).astype(np.int32)), fields),
                "collapsed": joined_words(w, np.cumsum(depth[:-1]) == 0).cast(pa.string()),
            }

    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return map_arrow(docs, find, f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string").withColumnRenamed("id", id_column)
