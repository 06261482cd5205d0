"""Answering requests as they arrive, with Structured Streaming.

The request files are read as a stream. ``dropDuplicates("request_id")`` keeps the ids already
answered in the checkpointed state store (and nothing else), so a client retry, even in a later
micro-batch or after a restart, is dropped. Each micro-batch then runs the ordinary batch plan
(search, gate, context) inside ``foreachBatch`` against an index built and prepared once per run, and writes
its answers to ``<sink>/batch_id=<n>`` with overwrite: if a batch is re-run after a failure, it
replaces its own output, so the sink never holds a duplicate. Late ``submitted_at`` values play
no part, so no watermark is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yojana.functions.encoders import HashingEncoder
from yojana.plans.index import build_vector_index, index_payload
from yojana.plans.recommend import answer_requests, hit_payload
from yojana.plans.search import HIT_TEXT_COLUMNS, semantic_search
from yojana.session import scratch_path
from yojana.sources.tables import is_folder, materialize, read_table, save_table, table_exists

SEARCH_COLUMNS = ["request_id", "rank", "scheme_id", "score"]
ANSWER_COLUMNS = ["request_id", "mode", "n_schemes", "scheme_ids", "context"]
SINK_SCHEMAS = {
    tuple(SEARCH_COLUMNS): "request_id bigint, rank int, scheme_id bigint, score double",
    tuple(ANSWER_COLUMNS): "request_id bigint, mode string, n_schemes int, scheme_ids array<bigint>, context string",
}


# Request files that one micro-batch takes at most, so that a backlog runs as several batches.
FILES_PER_BATCH = 32


def request_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None, retry_horizon: str | None = None,
                   modes: list[str] | None = None) -> DataFrame:
    """The request files of ``folder`` as a stream, with retried request_ids dropped.

    With ``modes`` other requests are left out first, so that their ids take no state.

    By default every answered id stays in the state store, so a retry is dropped however late it
    comes; the state grows with the number of requests (use the RocksDB state store provider for
    large streams). With ``retry_horizon`` (for example ``"1 day"``) ids are kept only until the
    watermark on ``received_at`` passes them by that much: the state stays bounded, retries within
    the horizon are dropped, and a row arriving later than the horizon is dropped as late data.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(folder)
    if modes:
        stream = stream.where(F.lower("mode").rlike("|".join(modes)))
    if retry_horizon:
        # Watermarks need a zoned timestamp; the server time is read in the session's time zone.
        timed = stream.withColumn("event_time", F.col("received_at").cast("timestamp"))
        return timed.withWatermark("event_time", retry_horizon).dropDuplicatesWithinWatermark(["request_id"])
    return stream.dropDuplicates(["request_id"])


def table_stream(spark: SparkSession, data_dir: str, modes: list[str] | None = None) -> DataFrame:
    """The requests table of a data folder as a stream."""
    schema = read_table(spark, data_dir, "requests").schema
    table = f"{data_dir.rstrip('/')}/requests.parquet"
    # A stream reads folders; a table that is one file is read as the only such file of its folder.
    folder, file_glob = (table, None) if is_folder(spark, table) else (data_dir.rstrip("/"), "requests.parquet")
    return request_stream(spark, folder, schema, file_glob, max_files_per_trigger=FILES_PER_BATCH, modes=modes)


def serve(stream: DataFrame, answer: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str,
          available_now: bool = True, generator=None, replies: str | None = None):
    """Run ``answer`` on each micro-batch and write its rows idempotently per batch id.

    With a ``generator``, each answered request's prompt is sent once: replies are stored keyed by
    request_id and prompt hash in ``replies`` (default ``<sink>-replies``), and a replayed batch
    finds its replies there instead of calling the generator again.

    With ``available_now`` the query processes everything present and stops; otherwise it keeps
    running. Either way the ``StreamingQuery`` is returned.
    """
    replies = replies or f"{sink.rstrip('/')}-replies"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            out = answer(batch)
            save_table(out, f"{sink}/batch_id={batch_id}")
            if generator is not None:
                from yojana.plans.generation import generate_once
                written = batch.sparkSession.read.parquet(f"{sink}/batch_id={batch_id}")
                generate_once(written.select("request_id", "prompt"), generator, replies, ["request_id"],
                              on_error="capture")
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_sink(spark: SparkSession, sink: str, columns: list[str]) -> DataFrame:
    """All answers written so far (the batch id folders are read as one table); empty before the
    first answered batch."""
    if not table_exists(spark, sink):
        return spark.createDataFrame([], SINK_SCHEMAS[tuple(columns)])
    return spark.read.parquet(sink).select(*columns)


def prepare(index: DataFrame, payload: DataFrame) -> dict:
    """What every search of an index needs, made once for all batches: its row count and the texts of hits."""
    return {"n_index": index.count(), "payload": materialize(payload, "hit-texts")}


def search_answerer(index: DataFrame, encoder, k: int = 10) -> Callable[[DataFrame], DataFrame]:
    prepared = prepare(index, index_payload(index, HIT_TEXT_COLUMNS))

    def answer(batch: DataFrame) -> DataFrame:
        return semantic_search(batch, index, encoder, k, staged=False, **prepared).select(*SEARCH_COLUMNS)
    return answer


def recommend_answerer(index: DataFrame, encoder, prompts: bool = True) -> Callable[[DataFrame], DataFrame]:
    """Answers with their prompts, which only a generator needs; without ``prompts`` they are left out."""
    prepared = prepare(index, hit_payload(index))
    columns = [*ANSWER_COLUMNS, "prompt"] if prompts else ANSWER_COLUMNS

    def answer(batch: DataFrame) -> DataFrame:
        return answer_requests(batch, index, encoder, **prepared).select(*columns)
    return answer


def _run(spark: SparkSession, data_dir: str, make_answerer, columns, modes, sink, checkpoint, generator=None) -> DataFrame:
    encoder = HashingEncoder(64)
    index = build_vector_index(read_table(spark, data_dir, "schemes"), encoder)  # once per run
    stream = table_stream(spark, data_dir, modes)
    sink = sink or scratch_path(spark, "stream-sink")
    checkpoint = checkpoint or f"{sink.rstrip('/')}-checkpoint"
    serve(stream, make_answerer(index, encoder), sink, checkpoint, generator=generator)
    return read_sink(spark, sink, columns)


def search_stream_job(spark: SparkSession, data_dir: str, sink: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Serve the search requests of ``data_dir`` as a stream; returns the sink's rows."""
    return _run(spark, data_dir, search_answerer, SEARCH_COLUMNS, ["search"], sink, checkpoint)


def recommend_stream_job(spark: SparkSession, data_dir: str, sink: str | None = None,
                         checkpoint: str | None = None, generator=None) -> DataFrame:
    """Serve filtered and direct requests of ``data_dir`` as a stream; returns the sink's rows."""
    answerer = partial(recommend_answerer, prompts=generator is not None)
    return _run(spark, data_dir, answerer, ANSWER_COLUMNS, ["filtered", "direct"], sink, checkpoint, generator)
