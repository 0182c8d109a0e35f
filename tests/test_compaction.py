"""The compacted snapshot table: any way of loading gives the same rows, in few files."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from curbtrace.sources import compaction
from curbtrace.sources.compaction import compact_snapshots, read_compacted
from curbtrace.sources.tables import read_table


def as_counts(df):
    return Counter(map(str, df.orderBy("source_file", "line_no").collect()))


def few_files(spark, odd_dir):
    """All rows of every fortieth snapshot file, with bad values and repeated rows."""
    return read_table(spark, odd_dir, "car_sightings").filter(F.crc32("source_file") % 40 == 0).cache()


def test_any_order_of_loads_gives_the_same_table(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "MERGE_AFTER", 2)
    raw = few_files(spark, odd_dir)
    once = compact_snapshots(raw, str(tmp_path / "once"))
    expected = as_counts(once)
    assert sum(expected.values()) == raw.select("source_file", "line_no").distinct().count() < raw.count()
    assert as_counts(once.select(*raw.columns)) == as_counts(raw.dropDuplicates(["source_file", "line_no"]))
    names = [r[0] for r in raw.select("source_file").distinct().collect()]
    random.Random(3).shuffle(names)
    root = str(tmp_path / "parts")
    for k in range(4):
        compact_snapshots(raw.filter(F.col("source_file").isin(names[k::4] + names[:3])), root)
    assert as_counts(read_compacted(spark, root)) == expected
    log = spark.read.parquet(f"{root}/log")
    assert log.filter("whole").count() > 0
    before = sorted(map(str, log.collect()))
    compact_snapshots(raw, root)
    assert sorted(map(str, spark.read.parquet(f"{root}/log").collect())) == before
    days = once.select("area_code", "file_date").distinct().count()
    assert len(list(Path(tmp_path, "once", "rows").rglob("part-*.parquet"))) == days


def test_a_failed_load_leaves_nothing(spark, odd_dir, tmp_path, monkeypatch):
    raw = few_files(spark, odd_dir)

    def fails(*_):
        raise OSError("made-up storage fault")

    with monkeypatch.context() as patched:
        patched.setattr(compaction, "_publish", fails)
        with pytest.raises(OSError):
            compact_snapshots(raw, str(tmp_path))
    assert read_compacted(spark, str(tmp_path)).count() == 0
    assert compact_snapshots(raw, str(tmp_path)).count() == raw.select("source_file", "line_no").distinct().count()
