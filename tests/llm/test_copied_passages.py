import random

import numpy as np
import pytest

from curbtrace.llm import copied_passages as module
from curbtrace.llm.copied_passages import copied_passages, first_holders
from tests.llm.texts import ODD, documents, prose


def word_list(text):
    return [w for w in (text or "").translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ") if w]


def brute_force(rows):
    """{row: (words, kept words, removed words)}; a window counts if a smaller id has it."""
    first, out = {}, {}
    texts = [(id_, word_list(text)) for id_, text in rows]
    for id_, words in texts:
        for k in range(len(words) - 49):
            window = tuple(words[k : k + 50])
            first[window] = min(first.get(window, id_), id_)
    for row, (id_, words) in enumerate(texts):
        gone = set()
        for k in range(len(words) - 49):
            if first[tuple(words[k : k + 50])] < id_:
                gone |= set(range(k, k + 50))
        out[row] = (len(words), " ".join(w for k, w in enumerate(words) if k not in gone), len(gone))
    return out


@pytest.mark.parametrize("depth", [2, 3, 4, 5, 8, 13])
def test_index_names_the_first_holder(depth):
    rng = np.random.default_rng(depth)
    texts = [rng.integers(0, 3, rng.integers(0, 60)) for _ in range(40)]
    holder = rng.permutation(40)
    first = {}
    for text, h in zip(texts, holder.tolist()):
        for k in range(len(text) - depth + 1):
            w = tuple(text[k : k + depth])
            first[w] = min(first.get(w, h), h)
    expected = [first.get(tuple(t[k : k + depth]), -1) if k + depth <= len(t) else -1 for t in texts for k in range(len(t))]
    bounds = np.cumsum([0, *map(len, texts)])
    assert first_holders(np.concatenate(texts).astype(np.uint64), bounds, holder, depth).tolist() == expected


@pytest.mark.parametrize("crowded", [2000, 3])
def test_removes_what_all_windows_show(spark, monkeypatch, crowded):
    monkeypatch.setattr(module, "CROWDED", crowded)
    rng = random.Random(3)
    shared = [prose(k, 90) for k in range(4)]
    texts = [*ODD, "loop " * 300, "loop " * 80, shared[0], shared[0], shared[0].replace(" ", "\n \t")]
    for k in range(60):
        parts = [prose(100 + k, rng.randrange(1, 60))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(shared).split()
            cut = rng.randrange(len(passage))
            parts += [" ".join(passage[cut:] if rng.random() < 0.3 else passage), prose(rng.randrange(10**6), rng.randrange(20))]
        texts.append(" ".join(parts))
    docs = documents(spark, texts, first_id=-20)
    found = {r.doc_id: r for r in copied_passages(docs.repartition(4)).collect()}
    assert len(found) == len(texts)
    for k, (size, kept, removed) in brute_force([(k - 20, t) for k, t in enumerate(texts)]).items():
        r = found[k - 20]
        assert (r.n_words, r.kept, sum(s.end - s.start for s in r.removed)) == (size, kept, removed), k


def test_rows_that_share_an_id(spark):
    text, other = prose(1, 60), prose(2, 70)
    rows = [(1, text), (1, text), (1, other), (2, text), (2, text), (None, other), (None, text), (None, prose(3, 55)), (None, prose(3, 55))]
    found = copied_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r.doc_id or 9, r.n_words, len(word_list(r.kept))) for r in found)
    assert kept == [(1, 60, 60), (1, 60, 60), (1, 70, 70), (2, 60, 0), (2, 60, 0), (9, 55, 55), (9, 55, 55), (9, 60, 0), (9, 70, 0)]


def test_no_documents(spark):
    assert copied_passages(documents(spark, [])).count() == 0
