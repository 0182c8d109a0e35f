import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from curbtrace.llm import warc
from curbtrace.llm.warc import page_captures, read_records, transactions, write_archives


def test_pages_round_trip(spark, tmp_path):
    html = ["<p>a</p>", None, "", "é 漢🙂\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "<p>a</p>", "x" * 90_000, "<p>a</p>"]
    rows = [(k, f"http://host{k}.example/a?b#c" if k else None, h, "x") for k, h in enumerate(html)]
    spark.createDataFrame(rows, "page_id long, url string, html string, record_id string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: r for r in page_captures(spark, str(tmp_path)).collect()}
    assert len(found) == len(html)
    for k, h in enumerate(html):
        body, r = (h or "").encode(), found[k]
        assert (r.payload_bytes, r.payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        latest = max(j for j, other in enumerate(html) if (other or "") == (h or ""))
        assert (r.record_type, r.refers_to) == (("response", None) if latest == k else ("revisit", latest))


def test_small_payloads_and_repeated_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "REVISIT_BYTES", 3)
    rows = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (5, "u", "long"), (5, "u", "long"), (None, "u", "long")], "capture_id long, url string, body string")
    write_archives(rows, str(tmp_path / "out"))
    kinds = transactions(read_records(spark, str(tmp_path / "out"))).select("response.kind", "response.payload_bytes").collect()
    assert sorted(map(tuple, kinds)) == [("response", 2), ("response", 2), ("response", 4), ("revisit", 0), ("revisit", 0)]


def test_reads_gzipped_archives_and_lone_responses(spark, tmp_path):
    # A made-up archive with one record per gzip member.
    record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <a>\r\nContent-Type: application/http\r\nContent-Length: 21\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhi\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(record) + gzip.compress(record.replace(b"<a>", b"<b>")))
    found = transactions(read_records(spark, str(tmp_path))).select("record_id", F.col("response.payload").cast("string"), "request").collect()
    assert sorted(map(tuple, found)) == [("<a>", "hi", None), ("<b>", "hi", None)]


def test_response_names_its_request_and_metadata(spark, tmp_path):
    # A made-up archive whose response names the other records.
    record = lambda kind, name, *to: "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *(f"WARC-Concurrent-To: <{x}>" for x in to), "Content-Length: 2", "", "hi", "", ""])
    records = [record("request", "q1"), record("metadata", "m1"), record("response", "r1", "q1", "m1"), record("request", "q2", "r2"), record("response", "r2", "q2"), record("request", "q3")]
    (tmp_path / "a.warc").write_text("".join(records), newline="")
    found = transactions(read_records(spark, str(tmp_path))).select("record_id", "request.record_id", "metadata.record_id").collect()
    assert sorted(map(tuple, found)) == [("<r1>", "<q1>", "<m1>"), ("<r2>", "<q2>", None)]


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert page_captures(spark, str(tmp_path)).count() == 0
