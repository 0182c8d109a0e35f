import random
import re

from curbtrace.llm.near_duplicates import near_duplicates
from tests.llm.texts import ODD, documents, prose

LOWER = {k: k + 32 for k in range(65, 91)}


def shingle_set(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def brute_force(rows):
    sets = [shingle_set(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if sets[a] and 100 * common >= 75 * len(sets[a] | sets[b]) and common:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    low = {}
    for (i, _), g in zip(rows, group, strict=True):
        low[g] = min(low.get(g, i), i)
    return {(i, len(s), low[g], low[g] == i) for (i, _), s, g in zip(rows, sets, group, strict=True)}


def edited(text, changes, rng):
    found = text.split(" ")
    for _ in range(changes):
        found[rng.randrange(len(found))] = f"edit{rng.randrange(10**6)}"
    return " ".join(found)


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(1)
    texts = list(ODD)
    for k in range(12):
        base = prose(k, rng.choice([6, 9, 30, 120]))
        texts += [base, base.upper(), base] + [edited(base, rng.randrange(1, 1 + len(base.split()) // 15 + 1), rng) for _ in range(6)]
    # One large group of edited copies, many of them near the threshold.
    base = prose(99, 150)
    texts += [edited(base, rng.randrange(1, 9), rng) for _ in range(150)]
    rng.shuffle(texts)
    docs = documents(spark, texts)
    got = {tuple(r) for r in near_duplicates(docs.repartition(5)).collect()}
    assert got == brute_force(list(enumerate(texts)))


def test_repeated_rows_and_null_ids(spark):
    text = prose(5, 40)
    docs = spark.createDataFrame([(4, text), (4, text), (4, "another text"), (9, text), (7, "another text"), (None, text)], "doc_id long, text string")
    got = sorted(near_duplicates(docs).collect(), key=str)
    assert {(r.doc_id, r.component_id, r.kept) for r in got if r.doc_id is not None} == {(4, 4, True), (9, 4, False), (7, 4, False)}
    assert [r.kept for r in got if r.doc_id is None] == [True]
    assert len(got) == 6


def test_no_documents(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
