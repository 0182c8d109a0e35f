"""Compare two tables row by row, with nulls equal to nulls.

Both sides go through one aggregation, so rows are shuffled once and equal
rows are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_sided_rows(left: DataFrame, right: DataFrame, columns: list[str], names: tuple[str, str]) -> DataFrame:
    """Distinct combinations of ``columns`` that only one table has, with ``side``, the name of that table."""
    both = left.select(*columns, F.lit(names[0]).alias("side")).unionByName(right.select(*columns, F.lit(names[1]).alias("side")))
    found = both.groupBy(*columns).agg(F.min("side").alias("side"), F.max("side").alias("last"))
    return found.filter("side = last").select("side", *columns)


def _copies(df: DataFrame, count: str) -> DataFrame:
    """Each row as many times as its column ``count`` says."""
    return df.filter(f"{count} > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), count))).drop("_copy", count)


def corrections(found: DataFrame, true: DataFrame, columns: list[str]) -> DataFrame:
    """What turns the table ``found`` into ``true``, copies counted.

    One row per surplus copy: ``action`` is ``withdraw`` for rows that ``found``
    has more often and ``add`` for rows that ``true`` has more often.  Rows are
    equal if all ``columns`` are; the other columns are taken from either.
    """
    others = [c for c in true.columns if c not in columns]
    both = found.select(*true.columns, F.lit(-1).alias("n")).unionByName(true.withColumn("n", F.lit(1)))
    sums = both.groupBy(*columns).agg(F.sum("n").alias("n"), *(F.max(c).alias(c) for c in others)).filter("n <> 0")
    action = F.when(F.col("n") > 0, "add").otherwise("withdraw")
    return _copies(sums.select(action.alias("action"), *true.columns, F.abs("n").alias("n")), "n")


def corrected(found: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """The table ``found`` after ``corrections``."""
    others = [c for c in found.columns if c not in columns]
    sign = F.when(F.col("action") == "withdraw", -1).otherwise(1)
    both = found.withColumn("n", F.lit(1)).unionByName(changes.select(*found.columns, sign.alias("n")))
    return _copies(both.groupBy(*columns).agg(F.sum("n").alias("n"), *(F.max(c).alias(c) for c in others)), "n").select(found.columns)
