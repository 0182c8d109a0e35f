"""Table and layer sinks."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text forms of timestamps in the map layers.
LAYER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATA_LAYER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def save_table(df: DataFrame, name: str, path: str, sort_by=None) -> DataFrame:
    """Save ``df`` as a named Parquet table at ``path``, replacing it.

    ``sort_by`` orders the written rows (a range-partitioned global sort, so
    the files hold consecutive key ranges).  Returns the table read back.
    """
    out = df.orderBy(*sort_by) if sort_by else df
    out.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def _layer_writer(df: DataFrame, time_format: str):
    """Headed CSV that keeps text as it is, with fixed timestamp text."""
    return (df.write.mode("overwrite").option("header", "true")
            .option("timestampNTZFormat", time_format).option("timestampFormat", time_format)
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))


def write_layer(df: DataFrame, path: str, time_format: str = LAYER_TIME_FORMAT) -> None:
    """One headed CSV (no index column) with fixed timestamp text."""
    _layer_writer(df.coalesce(1), time_format).csv(path)


def save_csv(df: DataFrame, path: str) -> DataFrame:
    """Save ``df`` as headed CSV files, written by all tasks, and return them read back with its types."""
    _layer_writer(df, LAYER_TIME_FORMAT).csv(path)
    return (df.sparkSession.read.schema(df.schema).option("header", "true")
            .option("timestampNTZFormat", LAYER_TIME_FORMAT).csv(path))


def layers_sink(layers: Mapping[str, DataFrame], root: str,
                formats: Mapping[str, str] | None = None) -> dict[str, str]:
    """Write each named layer under ``root/<name>``; returns the paths.

    Layers are small (one row per day, bin or tick, or per trip for the
    origin layer, which is written by all tasks in parallel).
    """
    formats = dict(formats or {})
    paths = {}
    for name, df in layers.items():
        path = os.path.join(root, name)
        fmt = formats.get(name, LAYER_TIME_FORMAT)
        if name == "trip_origins":
            _layer_writer(df, fmt).csv(path)
        else:
            write_layer(df, path, fmt)
        paths[name] = path
    return paths


def read_layer_text(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read a written layer back as text columns (header checked by name)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    header = spark.read.text(path).limit(1).first()
    if header is None or header[0] != ",".join(columns):
        raise ValueError(f"unexpected layer header in {path}: {header[0] if header else None}")
    return spark.read.schema(schema).option("header", "true").option("enforceSchema", "false").csv(path)
