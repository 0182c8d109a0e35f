import random

from curbtrace.llm.repeated_passages import repeated_passages
from tests.llm.texts import ODD, documents, prose


def brute_force(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        covered = bytearray(len(data))
        for k in range(len(data) - 99):
            window = data[k : k + 100]
            if window in seen:
                covered[k : k + 100] = b"\1" * 100
            seen.add(window)
        out.append((len(data), bytes(x for x, c in zip(data, covered, strict=True) if not c), sum(covered), bytes(covered).count(b"\0\1") + covered[:1].count(1)))
    return out


def test_removes_what_all_windows_show(spark):
    rng = random.Random(3)
    shared = [prose(k, 30) for k in range(4)]
    texts = list(ODD) + ["ab" * 400, "é" * 300, shared[0], shared[0]]
    for k in range(60):
        parts = [prose(100 + k, rng.randrange(1, 60))]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(shared)
            cut = rng.randrange(len(passage))
            parts += [passage[cut:] if rng.random() < 0.5 else passage, prose(rng.randrange(10**6), rng.randrange(20))]
        texts.append(" ".join(parts))
    found = {r.doc_id: r for r in repeated_passages(documents(spark, texts).repartition(4)).collect()}
    for k, (size, kept, removed, spans) in enumerate(brute_force(texts)):
        r = found[k]
        assert (r.n_bytes, bytes(r.kept), sum(s.end - s.start for s in r.removed), len(r.removed)) == (size, kept, removed, spans), k
    assert len(found) == len(texts)


def test_repeated_rows_count_once(spark):
    text, other = prose(1, 60), prose(2, 60)
    docs = spark.createDataFrame([(1, text), (1, text), (1, other), (2, text), (None, other)], "doc_id long, text string")
    kept = sorted((r.doc_id or 9, len(r.kept)) for r in repeated_passages(docs).collect())
    assert kept == [(1, len(other)), (1, len(text)), (1, len(text)), (2, 0), (9, 0)] or kept == sorted([(1, len(other)), (1, len(text)), (1, len(text)), (2, 0), (9, 0)])


def test_no_documents(spark):
    assert repeated_passages(documents(spark, [])).count() == 0
