"""Comparison of tables with copies, nulls and one-sided rows."""

from collections import Counter

from curbtrace.operators.compare import corrected, corrections, one_sided_rows

SCHEMA = "plate string, lat double, km double"


def test_corrections_count_copies(spark):
    found = [("a", 1.0, 5.0)] * 3 + [("b", None, None), (None, 2.0, 1.0), ("c", 3.0, 2.0)]
    true = [("a", 1.0, 5.0)] + [("b", None, None)] * 3 + [("c", 3.0, 2.0), ("d", 4.0, None)]
    f, t = (spark.createDataFrame(rows, SCHEMA) for rows in (found, true))
    changes = corrections(f, t, ["plate", "lat"])
    assert Counter(map(tuple, changes.collect())) == {("withdraw", "a", 1.0, 5.0): 2, ("add", "b", None, None): 2, ("withdraw", None, 2.0, 1.0): 1, ("add", "d", 4.0, None): 1}
    assert Counter(map(tuple, corrected(f, changes, ["plate", "lat"]).collect())) == Counter(true)


def test_one_sided_rows_are_distinct_and_know_nulls(spark):
    left = spark.createDataFrame([("a", None, 1.0), ("a", None, 2.0), ("b", 1.0, 1.0), ("A", 1.0, 1.0)], SCHEMA)
    right = spark.createDataFrame([("a", None, 3.0), ("b", 1.5, 1.0), ("b", 1.5, 1.0)], SCHEMA)
    found = one_sided_rows(left, right, ["plate", "lat"], ("left", "right")).collect()
    assert sorted(map(tuple, found)) == [("left", "A", 1.0), ("left", "b", 1.0), ("right", "b", 1.5)]
