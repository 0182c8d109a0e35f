import random
import re

import numpy as np

from curbtrace.llm import decontamination
from curbtrace.llm.decontamination import WordIndex, contamination
from tests.llm.texts import ODD, documents, prose


def found_words(text):
    lower = (text or "").translate({k: k + 32 for k in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(text, items):
    own, hit, which = found_words(text), set(), set()
    for item, phrase_text in items:
        asked = found_words(phrase_text)
        windows = [asked[k : k + 13] for k in range(max(1, len(asked) - 12))] if asked else []
        for window in windows:
            for k in range(len(own) - len(window) + 1):
                if own[k : k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    which.add(item)
    return len(own), len(hit), sorted(which), bool(hit) and 20 * len(hit) >= len(own)


def cases():
    rng = random.Random(7)
    items = [(k, prose(k, rng.randrange(10, 40))) for k in range(15)]
    items += [(20, "two odd words"), (21, ""), (22, None), (23, "the " * 14), (24, items[0][1]), (None, "word")]
    texts = [*ODD, "the " * 50, "Two ODD, words! two odd words"]
    for k in range(40):
        parts = [prose(500 + k, rng.randrange(80))]
        for _ in range(rng.randrange(3)):
            asked = (rng.choice(items[:15])[1]).split()
            cut = rng.randrange(len(asked))
            parts += ["; ".join(asked[cut:]).upper() if rng.random() < 0.5 else " ".join(asked), prose(rng.randrange(10**6), 9)]
        texts.append("\n".join(parts))
    return texts, items


def check(spark):
    texts, items = cases()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in contamination(documents(spark, texts).repartition(3), benchmark).collect()}
    for k, text in enumerate(texts):
        r = got[k]
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == brute_force(text, [i for i in items if i[0] is not None]), k


def test_equals_a_plain_search(spark):
    check(spark)


def test_several_passes_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 300)
    check(spark)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in contamination(documents(spark, ["some words"]), empty).collect()] == [0]
    assert contamination(documents(spark, []), empty).count() == 0


def test_index_locates_every_occurrence():
    text = np.random.default_rng(1).integers(1, 6, 500)
    index = WordIndex(text, 6)
    phrases = np.array([[2, 3, 4], [0, 5, 5], [0, 0, 2]])
    start, end = index.search(phrases, np.array([3, 2, 1]))
    for phrase, a, b in zip(([2, 3, 4], [5, 5], [2]), start, end, strict=True):
        at = [k for k in range(500) if text[k : k + len(phrase)].tolist() == phrase]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == at
