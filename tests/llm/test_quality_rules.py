import math
import re

from pyspark.sql import functions as F

from curbtrace.llm.quality_rules import judged, measures, shows_at_most
from tests.llm.texts import ODD, documents, prose


def counted(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(found[k : k + 8]) for k in range(len(found) - 7)]
    inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_counts(spark):
    base = prose(3, 30)
    texts = [*ODD, f"{base} {base}", f"{base}\n\n {base}\n{base}\n", "a b c d e f g h a b c d e f g h i", "x | y\r\n#1 # $ é&\n x | y\r\n", prose(4, 200), "la " * 90]
    got = {r[0]: r for r in measures(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(text), k


def test_exact_binomial_bound(spark):
    cases = [(k, n) for n in (1, 50, 400, 3000) for k in (0, 1, 5, 20, 40) if k <= n]
    rows = spark.createDataFrame(cases, "k long, n long")
    for r in rows.withColumn("held", shows_at_most(F.col("k"), F.col("n"), 0.02, F.lit(0.01))).collect():
        tail = sum(math.comb(r.n, j) * 0.02**j * 0.98 ** (r.n - j) for j in range(r.k + 1))
        assert r.held == (tail <= 0.01)


def test_rejects_junk_only_where_labels_prove_it(spark):
    good = [prose(k, 40) for k in range(1500)]
    junk = [" | ".join(prose(9000 + k, 40).split()) for k in range(30)]
    docs = documents(spark, good + junk)
    labels = spark.range(1400).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    found = {r.doc_id: r.kept for r in judged(docs, labels).collect()}
    assert all(found[k] for k in range(1500)) and not any(found[k] for k in range(1500, 1530))
    few = {r.doc_id: r.kept for r in judged(docs, labels.limit(50)).collect()}
    assert all(few.values())


def test_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert judged(documents(spark, []), labels).count() == 0
