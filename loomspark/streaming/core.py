"""Stream sources, restart-safe sinks and a runner for bounded runs.

Sinks written from ``foreachBatch`` put each micro-batch in its own
``batch_id=N`` folder with a dynamic partition overwrite.  A batch replayed
after a failure rewrites exactly its own folder, so the sink is idempotent,
and together with the checkpointed offsets and state nothing is lost or
counted twice across a stop and restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

WINDOW_PARTITIONS = 12


def file_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int = 1,
                fmt: str = "parquet") -> DataFrame:
    """A stream over files arriving in ``path``, oldest first, with a declared schema."""
    return spark.readStream.format(fmt).schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).load(path)


def kafka_stream(spark: SparkSession, servers: str, topics: str, max_offsets_per_trigger: int | None = None,
                 starting_offsets: str = "earliest", value_col: str = "line") -> DataFrame:
    """Messages of Kafka topics as (kafka_partition, kafka_offset, received_at, ``value_col``).

    ``value_col`` is ``line`` for the raw request topic and ``record`` for processed records.

    Needs the Kafka connector on the classpath; offsets are tracked in the
    query's checkpoint, so a restart resumes where the last batch ended.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers) \
        .option("subscribe", topics).option("startingOffsets", starting_offsets)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                                F.col("timestamp").alias("received_at"), F.col("value").cast("string").alias(value_col))


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a text socket (for demos; it keeps no offsets and cannot resume)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load() \
        .withColumnRenamed("value", "line")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into ``path/batch_id=N``, replacing that batch if it is replayed."""
    df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def batch_sink(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending each (optionally transformed) batch to ``path``."""
    def sink(df: DataFrame, batch_id: int) -> None:
        out = transform(df) if transform else df
        write_batch(out, path, batch_id)
    return sink


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    """Every row a batch sink holds (with its ``batch_id``)."""
    return spark.read.parquet(path)


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """For a sink fed by an update-mode query: the newest row of each key.

    ``max_by`` over the batch id is a partial aggregation, so reading the
    result does not regroup whole batches in one task.
    """
    df = read_sink(spark, path)
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
    return latest.select(*keys, *[F.col("_r." + c).alias(c) for c in cols])


def run_available(query_builder, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Start a stream that processes everything available now, then stops; waits for it.

    ``query_builder`` is a ``DataStreamWriter``.  Re-running with the same
    checkpoint resumes after the last committed batch.
    """
    writer = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def run_windowed(rows: DataFrame, output_mode: str, sink: Callable[[DataFrame, int], None], checkpoint: str, name: str,
                 partitions: int = WINDOW_PARTITIONS) -> StreamingQuery:
    """:func:`run_available` for event-time windows, with their state in at most ``partitions`` partitions.

    Every state partition costs a task and a file in each batch, however few rows it holds.  The watermark keeps this state
    small, so it needs far fewer partitions than the session's large shuffles.  A checkpoint keeps the number it began with.
    """
    conf, key = rows.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(key)
    conf.set(key, min(int(usual), partitions))
    try:
        return run_available(rows.writeStream.outputMode(output_mode).foreachBatch(sink), checkpoint, name)
    finally:
        conf.set(key, usual)


def ntz_event_time(df: DataFrame, col: str = "ts", out: str = "event_ts") -> DataFrame:
    """A zoned copy of a ``timestamp_ntz`` column for watermarks, which need ``timestamp``.

    The cast keeps the wall-clock reading in the session zone, and converting
    window bounds back with :func:`to_ntz` restores the same reading.
    """
    return df.withColumn(out, F.col(col).cast("timestamp"))


def to_ntz(col) -> F.Column:
    """Back to a local timestamp without zone."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("timestamp_ntz")


def latest_rows(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Newest row per key within one DataFrame (a window over small per-key groups)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
