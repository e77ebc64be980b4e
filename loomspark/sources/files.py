"""File sources and sinks: lines, delimited text, JSON, whole files and packed small files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``) of a file, a folder or gzip files; the source file is ``file``."""
    return spark.read.text(path).withColumn("file", F.col("_metadata.file_name"))


def read_delimited(spark: SparkSession, path: str, sep: str, schema: str, header: bool = False) -> DataFrame:
    """Typed rows split on a separator (one or more characters) with a declared schema.

    Empty fields read as null; no schema inference pass runs over the data.
    """
    return spark.read.schema(schema).option("sep", sep).option("header", header).csv(path)


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """JSON lines; pass a schema in production so no inference pass runs."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.json(path)


def read_whole_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One unsplit record per file, empty files included: ``path``, ``content`` (bytes) and ``size``.

    The ``binaryFile`` source lists empty files but returns no record for them, so they are added from its listing.
    """
    source = spark.read.format("binaryFile").load(f"{path.rstrip('/')}/{glob}" if glob else path)
    filled = source.select("path", "content", F.col("length").alias("size"))
    names = spark.createDataFrame([(name,) for name in source.inputFiles()], "name string")
    # Listed names are URL-encoded, except for a plus sign.
    plain = F.regexp_replace(F.url_decode(F.replace("name", F.lit("+"), F.lit("%2B"))), "^file:///", "file:/")
    empty = names.select(plain.alias("path")).join(source.select("path"), "path", "left_anti")
    return filled.unionByName(empty.select("path", F.lit(b"").alias("content"), F.lit(0).cast("long").alias("size")))


def read_as(written: DataFrame, path: str) -> DataFrame:
    """What a job wrote to ``path``, with the columns of ``written``; no rows if the job wrote none.

    Without a declared schema a folder that received no rows can't be read.
    """
    return written.sparkSession.read.schema(written.schema).parquet(path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and continue from the stored copy."""
    df.write.parquet(path)
    return read_as(df, path)


def compact_small_files(spark: SparkSession, src: str, dst: str, files_per_output: int = 10_000,
                        relative_to: str | None = None, min_partitions: int | None = None) -> None:
    """Pack many small files into (path, bytes, size) records in a few large Parquet files.

    Every file becomes one record, empty ones included.  A reading task takes only a few dozen files, so the records are
    gathered into partitions of the advisory size (or ``min_partitions``) before they are written, at most
    ``files_per_output`` per file.  Paths are stored relative to ``relative_to`` when given.
    """
    files = read_whole_files(spark, src)
    if relative_to is not None:
        prefix = F.lit(relative_to.rstrip("/") + "/")
        inside = F.substr("path", F.instr("path", prefix) + F.length(prefix))
        files = files.withColumn("path", F.when(F.contains("path", prefix), inside).otherwise(F.col("path")))
    files = files.repartition(min_partitions) if min_partitions else files.hint("rebalance")
    files.write.mode("overwrite").option("maxRecordsPerFile", files_per_output).parquet(dst)


def read_packed_files(spark: SparkSession, path: str) -> DataFrame:
    """Records written by :func:`compact_small_files`."""
    return spark.read.parquet(path).select("path", "content", "size")


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = False) -> None:
    """Delimited text output; nulls are written as empty fields."""
    df.write.mode("overwrite").option("sep", sep).option("header", header).csv(path)


def write_partitioned_json(df: DataFrame, path: str, by: list[str]) -> None:
    """JSON lines with one folder per value of ``by``, replacing the target."""
    df.write.mode("overwrite").partitionBy(*by).json(path)


def from_rows(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A DataFrame from literal rows with a declared schema."""
    return spark.createDataFrame(rows, schema)


def number_range(spark: SparkSession, lo: int, hi: int) -> DataFrame:
    """Integers ``lo`` to ``hi`` inclusive, generated in parallel."""
    return spark.range(lo, hi + 1)
