"""Session helpers: a sensible default session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tidepool", **conf: str) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    It is ``spark.checkpoint.dir`` as the cluster configures it. Only a local-mode
    session without that setting gets a private folder of its own, because a
    machine-local folder is not reachable from executors on other hosts.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="tidepool-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the work root, e.g. for a streaming query's checkpoint."""
    name = "-".join(parts) if parts else "run"
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stage(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Jobs that reuse an intermediate result many times (ranks, candidate headers)
    stage it once instead of recomputing its whole plan at every use, and a lost
    executor then costs a re-read instead of a recomputation.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``.

    Grouped pandas functions and per-row sinks refer to functions of this package,
    which the workers must import. The package is zipped once per context on the
    driver and added with ``addPyFile``, which serves it to every executor; an
    installation on the cluster's Python path works as well.
    """
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    folder = tempfile.mkdtemp(prefix="tidepool-package-")
    archive = os.path.join(folder, "tidepool.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for source in sorted(package.rglob("*.py")):
            z.write(source, source.relative_to(package.parent))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
