import hashlib
import os
import re

from pyspark.sql import functions as F

from curbtrace.llm.secrets import document_secrets, secrets, without_live_secrets
from tests.conftest import data_root
from tests.llm.texts import ODD, documents, prose

# All credentials here are made up for the tests.
KEY = "AKIA" + "Q7Z" * 5
HEX = "0123456789abcdef" * 2
BASE = (
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), lambda m: len(m[2]) >= 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
)


def expected(text):
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, good) in enumerate(BASE) for m in pattern.finditer(text or "") if good(m)]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def test_base_spans(spark):
    texts = [*ODD, f'é🙂 token = "{HEX}" x', f"PassWord:'short' secret=token:abcdefghij api_key=={KEY}", f"{KEY} {HEX}{HEX} AKIA123 abc", "token=" * 30, f"password={HEX}", f"{HEX}", "apikey = 12345678\napi-key=12345678", "toKen=ſecret=12345678 TOKEN=ABCDEFGH"]
    got = {r.doc_id: r.spans for r in secrets(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in got[k] if s.kind != "alone"] == expected(text), text


def test_owners_tell_copied_from_live(spark):
    rows = [(k, f"{prose(k, 5)} password = example123 {prose(k, 5)}", f"source{k}", "en") for k in range(5)]
    rows += [(10, "token: Live1234567890abcd", "source1", "en"), (11, "see Live1234567890abcd here, not Other1234567890abcd", "source1", "fr"), (12, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = {r.doc_id: [(s.kind, s.owners, s.repositories, s.live) for s in r.spans] for r in secrets(docs).collect()}
    assert got[0] == [("assign", 5, 5, False)]
    assert got[10] == [("assign", 1, 2, True)] and got[11] == [("alone", 1, 2, True)] and got[12] == []
    masked = {r.doc_id: r.text for r in without_live_secrets(docs.union(docs)).collect()}
    assert masked[10] == "<secret>" and masked[11] == "see <secret> here, not Other1234567890abcd"
    assert masked[0] == rows[0][1] and masked[12] is None
    assert without_live_secrets(docs.union(docs)).count() == 2 * len(rows)


def test_copies_of_a_passage_count_once(spark):
    words = prose(7, 60).split()
    passage = lambda k: " ".join([*words[:30], "token: Copied1234567890", *words[30 : 35 + k % 3], "changed", *words[36 + k % 3 :]])
    rows = [(k, f"{prose(100 + k, 80)} {passage(k)} {prose(200 + k, 80)}", f"source{k}", "en") for k in range(8)]
    rows += [(20 + k, "password = Whole1234567890", f"source{k}", "en") for k in range(8)]
    rows += [(40 + k, f"{prose(300 + k, 40)} secret = Example1234567890 {prose(400 + k, 40)}", f"source{k}", "en") for k in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = {r.doc_id: [(s.owners, s.live) for s in r.spans] for r in secrets(docs).collect()}
    assert all(got[k] == got[20 + k] == [(1, True)] and got[40 + k] == [(8, False)] for k in range(8))
    masked = {r.doc_id: r.text for r in without_live_secrets(docs).collect()}
    assert all("Copied" not in masked[k] and "Example" in masked[40 + k] for k in range(8))


def test_masking_keeps_columns_of_any_name(spark):
    """The secret is made up for the test."""
    docs = spark.createDataFrame([(1, "token: Live1234567890abcd", "s", "en", "a", 2, "c")], "doc_id long, text string, source string, lang string, _id string, _own int, _spans string")
    assert list(map(tuple, without_live_secrets(docs).collect())) == [(1, "<secret>", "s", "en", "a", 2, "c")]


def test_long_texts_with_many_matches(spark):
    """Texts of many blocks, some without a place to cut; all secrets are made up for the test."""
    sums = [hashlib.md5(str(k).encode()).hexdigest() for k in range(3000)]
    texts = ["\n".join(f"{v}  file{k}é🙂" for k, v in enumerate(sums)), " ".join(f"token  =  '{v}" for v in sums[:500]), "g".join(sums[:300]), "x" * 3990 + " password : " + sums[0] + " " + "y " * 3000 + KEY]
    docs = documents(spark, texts)
    got = {r.doc_id: r.spans for r in secrets(docs).collect()}
    for k, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in got[k] if s.kind != "alone"] == expected(text)
    masked = {r.doc_id: r.text for r in without_live_secrets(docs).collect()}
    assert masked[0] == "\n".join(f"<secret>  file{k}é🙂" for k in range(3000))
    assert masked[3] == "x" * 3990 + " <secret> " + "y " * 3000 + "<secret>"


def test_runs_no_python(spark):
    plan = secrets(documents(spark, ["a"])).select(F.size("spans"))._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_no_documents(spark):
    assert secrets(documents(spark, [])).count() == 0


def test_digests_of_a_whole_table(spark):
    tables = os.path.join(data_root(), "odd")
    texts = {(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}
    digest = lambda text: hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in expected(text)).encode()).hexdigest()
    number = lambda text, kind: sum(k == kind for k, _, _ in expected(text))
    found = document_secrets(spark, tables).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect()
    assert {tuple(r) for r in found} == {(k, number(t, "assign"), number(t, "access"), number(t, "hex"), digest(t)) for k, t in texts}
