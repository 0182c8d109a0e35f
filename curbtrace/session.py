"""Session helpers: recommended settings and a shared scratch root.

Jobs that write intermediate results (checkpoints, stream state, exported
layers) put them under the folder named by ``spark.checkpoint.dir`` so that
every executor of a cluster sees them.  Only a single-process session without
that setting gets a private temporary folder; on a cluster it is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for.  Times are handled as wall-clock
# TIMESTAMP_NTZ values, so the session zone only matters for rendering
# TIMESTAMP (instant) columns; UTC keeps that rendering stable.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Snapshot rows repeat so much that a megabyte of Parquet holds some 150,000 of
# them; the default of 128 MB would give one task 20 million rows.
SPLIT_BYTES = 16 << 20


def _bytes(spark: SparkSession, size: str) -> int:
    """A size setting such as ``128m`` or ``134217728b`` in bytes."""
    return spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs expect (safe to call repeatedly).

    Tables are read in splits of at most ``SPLIT_BYTES``; a smaller setting stays.

    Snapshot folders hold one small file per area and poll minute, so listing
    them visits many directories; listing runs as a Spark job with one task
    per directory by default, which costs more than the listing itself.
    Bounding it at a few tasks per core lists the same directories in far
    fewer, longer tasks.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    if _bytes(spark, split) > SPLIT_BYTES:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(SPLIT_BYTES))
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(max(8, 2 * cores)))


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master.partition("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="curbtrace-ckpt-")
    sc.setCheckpointDir(configured)
    current = sc.getCheckpointDir() or configured
    return current.removeprefix("file:")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    path = os.path.join(checkpoint_root(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (like ``--py-files``).

    Needed by the jobs that run Python on executors (the streaming trip
    detector); a no-op when the package is already shipped in this context.
    """
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_curbtrace_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="curbtrace-pyfiles-"), "curbtrace.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("curbtrace", os.path.relpath(full, package_dir)))
    sc.addPyFile(target)
    sc._curbtrace_shipped = True
