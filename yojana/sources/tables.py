"""Reading the input tables and writing the raw, clean, vector and snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def save_table(df: DataFrame, target: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write ``df`` to a folder path or a catalog table name, replacing it by default."""
    writer = df.write.format(fmt).mode(mode)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")  # long texts that recur in nearby rows take little room
    if _is_path(target):
        writer.save(target)
    else:
        writer.saveAsTable(target)


def table_exists(spark: SparkSession, target: str, fmt: str = "parquet") -> bool:
    if not _is_path(target):
        return spark.catalog.tableExists(target)
    try:
        spark.read.format(fmt).load(target).schema
        return True
    except AnalysisException:
        return False


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path in any store that Spark reads is a folder."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory()


def load_table(spark: SparkSession, target: str, fmt: str = "parquet", produced_by: str | None = None) -> DataFrame:
    """Read a table written by an earlier stage; if it is missing, say which stage makes it."""
    if not table_exists(spark, target, fmt):
        hint = f"; run {produced_by} first" if produced_by else ""
        raise FileNotFoundError(f"table {target} does not exist{hint}")
    if _is_path(target):
        return spark.read.format(fmt).load(target)
    return spark.table(target)


def snapshot_table(df: DataFrame, target: str, refresh: bool = False, fmt: str = "parquet") -> DataFrame:
    """Create ``target`` from ``df`` only when it is absent, or replace it when ``refresh`` is set.

    Returns the snapshot as it stands after the call.
    """
    spark = df.sparkSession
    if refresh or not table_exists(spark, target, fmt):
        save_table(df, target, fmt, mode="overwrite")
    return load_table(spark, target, fmt)


def materialize(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared folder and return it read back.

    Cuts the lineage: later actions (and retries after a lost executor) read stored rows instead
    of recomputing the plan, and per-row ids derived from the scan are stable.
    """
    from yojana.session import scratch_path

    target = scratch_path(df.sparkSession, name)
    save_table(df, target, fmt)
    return df.sparkSession.read.format(fmt).load(target)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give ``df`` at least one partition per core before per-row heavy work.

    Small tables often arrive as one file (one partition) and would be processed by one task.
    Large inputs already have many splits and are returned untouched, without a shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def preview(df: DataFrame, cols: list[str] | None = None, n: int = 5, width: int = 50,
            order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows (by ``order_by``, else the first column) with long cells shortened to ``width``.

    A short look at a stage's output; the limit is the point of it. Only ``n`` rows per task
    reach the final single-task limit.
    """
    from pyspark.sql import functions as F

    from yojana.functions.text import shorten

    cols = cols or df.columns
    order = order_by or [cols[0]]
    shown = [shorten(F.col(c).cast("string"), width).alias(c) for c in cols]
    return df.orderBy(*order).limit(n).select(*shown)
