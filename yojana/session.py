"""Session construction and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (coalescing, skew-join splitting) and UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "yojana", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables and stream checkpoints.

    It is ``spark.checkpoint.dir`` as configured for the session. Intermediate results are written
    there (never to a machine-local folder) so that a lost executor does not force a recompute of
    the whole lineage.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one run's intermediate table."""
    return f"{shared_dir(spark)}/yojana/{name}-{uuid.uuid4().hex[:12]}"


def table_path(spark: SparkSession, name: str) -> str:
    """Where a job keeps its output table between runs.

    With the setting ``spark.yojana.tables.dir`` it is a fixed folder there, so a later run overwrites
    or finds the table; without it, a fresh folder for this run.
    """
    kept = spark.conf.get("spark.yojana.tables.dir", None)
    return f"{kept.rstrip('/')}/{name}" if kept else scratch_path(spark, name)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, as ``--py-files`` would.

    On a cluster the package is normally installed on every node; this helper covers sessions
    started without it. The archive is written to the shared folder when that is a local path.
    """
    import os
    import zipfile

    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    if "://" in base:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    os.makedirs(base, exist_ok=True)
    archive = os.path.join(base, f"yojana-{uuid.uuid4().hex[:12]}.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(archive)
