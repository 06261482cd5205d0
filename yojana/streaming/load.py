"""Requests per service centre and hour, kept current while requests arrive.

Each micro-batch adds what its new requests contribute to the hours they belong to, past ones included, in a
folder of its own; a batch run again after a failure replaces its folder. An hour's figure is the sum of its
contributions, so neither the order of arrival nor the size of batches matters, and no request is too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yojana.session import scratch_path
from yojana.sources.tables import table_exists
from yojana.streaming.serve import serve, table_stream

LOAD_SCHEMA = "centre_code string, hour_start timestamp_ntz, n_requests bigint, n_late bigint"


def hourly_load(requests: DataFrame) -> DataFrame:
    """Requests per centre and clock hour of submission (of receipt where that is null), and how many of them
    came in after the hour's end."""
    # Subtraction keeps local time as it is; truncation would pass through the session's time zone.
    hour = F.expr("at - make_dt_interval(0, 0, minute(at), extract(SECOND FROM at))")
    timed = requests.select("centre_code", "received_at", F.coalesce("submitted_at", "received_at").alias("at"))
    late = F.col("received_at") >= F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
    return (timed.withColumn("hour_start", hour.cast("timestamp_ntz")).groupBy("centre_code", "hour_start")
            .agg(F.count(F.lit(1)).alias("n_requests"), F.count_if(late).alias("n_late")))


def read_load(spark: SparkSession, sink: str) -> DataFrame:
    """The figures as they stand after all batches so far."""
    parts = spark.read.parquet(sink) if table_exists(spark, sink) else spark.createDataFrame([], LOAD_SCHEMA)
    return parts.groupBy("centre_code", "hour_start").agg(F.sum("n_requests").alias("n_requests"), F.sum("n_late").alias("n_late"))


def live_centre_load(spark: SparkSession, data_dir: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Read the requests of ``data_dir`` as a stream and return the hourly load of each centre afterwards.

    With the same ``sink`` and ``checkpoint`` a later run goes on where the last one stopped.
    """
    sink = sink or scratch_path(spark, "centre-load")
    serve(table_stream(spark, data_dir), hourly_load, sink, checkpoint or f"{sink.rstrip('/')}-checkpoint")
    return read_load(spark, sink)


#: The same figures from the whole table at once.
LIVE_CENTRE_LOAD_SQL = """
WITH once AS (SELECT DISTINCT request_id, centre_code, received_at, date_trunc('hour', coalesce(submitted_at, received_at)) AS hour_start FROM requests)
SELECT centre_code, hour_start, count(*) AS n_requests, count(*) FILTER (received_at >= hour_start + INTERVAL 1 HOUR) AS n_late
FROM once GROUP BY ALL
"""
