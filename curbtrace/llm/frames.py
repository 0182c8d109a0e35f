"""Small helpers shared by the text operators: tables, checkpoints, Arrow tasks, components."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """Folder that the driver and all executors see: ``spark.checkpoint.dir``.

    A single-process session without that setting gets a private folder; a cluster without it is an error.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir()
    if folder is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if context.master.partition("[")[0] != "local":
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
        folder = context.getCheckpointDir()
    return folder


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that a lost executor costs no recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def map_arrow(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[dict] | dict], schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch; it returns the columns of ``schema`` by name."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    out = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = function(batch)
            for columns in [made] if isinstance(made, dict) else made:
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, field.type, from_pandas=False) for field, x in ((f, columns[f.name]) for f in out)]
                yield pa.RecordBatch.from_arrays([a if a.type == f.type else a.cast(f.type) for a, f in zip(arrays, out, strict=True)], schema=out)

    return df.mapInArrow(run, schema)


def lists(values: list, kind: pa.DataType) -> pa.ListArray:
    """An Arrow column of number lists from numpy arrays, without a Python object for each number."""
    import numpy as np

    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.astype(kind.to_pandas_dtype(), copy=False), kind))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph: rows (node, component) with the smallest node as component.

    ``edges`` has the long columns a and b.  Alternating star steps re-hang the neighbours of each node on its
    smallest neighbour until only stars are left, which takes a number of steps that grows with the logarithm of the
    number of nodes.  Each step is an aggregation that combines before its shuffle and a join that can be split
    where one node has very many neighbours.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        # Larger neighbours go to the smallest one, or to the node itself.
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        # Then smaller neighbours, and the node, go to the smallest one.
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        rest = edges.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(least.select("a", F.col("low").alias("b")).union(rest).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now


def written(df: DataFrame) -> DataFrame:
    """``df`` written once as a Parquet table in the shared folder, which takes less room than a checkpoint."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
