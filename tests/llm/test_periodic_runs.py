import itertools
import random

import numpy as np

from curbtrace.llm.periodic_runs import maximal_runs, periodic_runs
from tests.llm.texts import ODD, documents, prose


def brute_force(words, least):
    """All runs by trying every period."""
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        start = 0
        while start < n - q:
            end = start
            while end < n - q and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(least, 2 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def runs(symbols, least):
    found = maximal_runs(np.array(symbols, np.uint64), least)
    assert sorted(found.tolist(), key=lambda r: (r[0], r[2])) == found.tolist()
    return sorted(map(tuple, found.tolist()))


def test_all_short_sequences():
    for n in range(13):
        for symbols in itertools.product((0, 1), repeat=n):
            assert runs(symbols, 2) == brute_force(symbols, 2), symbols


def test_repetitive_sequences():
    rng = random.Random(5)
    thue = [bin(k).count("1") % 2 for k in range(600)]
    fibonacci, before = [0], [1]
    while len(fibonacci) < 700:
        fibonacci, before = fibonacci + before, fibonacci
    cases = [thue, fibonacci, [0] * 300, [0, 1] * 150 + [0] + [0, 1] * 150, [0] * 99 + [1] + [0] * 99 + [1] + [0] * 50]
    for _ in range(150):
        symbols = []
        while len(symbols) < 200:
            unit = [rng.randrange(rng.choice((2, 3, 50))) for _ in range(rng.randrange(1, 30))]
            symbols += (unit * 9)[: rng.randrange(1, 120)]
        cases.append(symbols)
    for symbols in cases:
        for least in (2, 12):
            assert runs(symbols, least) == brute_force(symbols, least), symbols


def test_documents(spark):
    loop = " ".join(["all work and no play"] * 9)
    texts = list(ODD) + [loop, f"  {prose(1, 40)}\n{loop}\t\t{prose(2, 7)} ", "A a " * 20, prose(3, 3000), "漢 字\n" * 7]
    found = {r.doc_id: r for r in periodic_runs(documents(spark, texts).repartition(3)).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\v", " ").replace("\f", " ").split(" ") if w]
        expected = sorted(brute_force(words, 12), key=lambda r: (r[0], r[2]))
        dropped = {i for start, length, q in expected for i in range(start + q, start + length)}
        assert (found[k].n_words, [tuple(r) for r in found[k].runs]) == (len(words), expected)
        assert found[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_no_documents(spark):
    assert periodic_runs(documents(spark, [])).count() == 0
