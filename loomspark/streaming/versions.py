"""Tables that micro-batches replace piece by piece, and that readers see only in finished states.

A table is cut into slots, such as stretches of event time.  A batch writes the new content of every slot it touches to a
folder of its own and then a short list of these slots, which publishes them all in one step.  The newest version of a
slot counts.  A batch that runs again after a failure writes the same folders again.  Reading opens just the current
versions, however many updates came before.  Older versions stay on disk until the storage expires them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOT = "slot"
_LISTED = f"batch_id long, {SLOT} long, filled boolean"


def publish_slots(rows: DataFrame, path: str, batch_id: int, touched: DataFrame) -> None:
    """Replace the slots listed in ``touched`` by ``rows``, which carry their ``slot``; a slot without rows is emptied."""
    spark = rows.sparkSession
    data = f"{path}/data/batch_id={batch_id}"
    rows.write.mode("overwrite").partitionBy(SLOT).parquet(data)
    filled = spark.read.schema(rows.schema).parquet(data).select(SLOT, F.lit(True).alias("filled")).distinct()
    touched.select(SLOT).distinct().join(filled, SLOT, "left").select(
        F.lit(batch_id).cast("long").alias("batch_id"), SLOT, F.coalesce("filled", F.lit(False)).alias("filled")) \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/published/batch-{batch_id}")


def read_slots(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The current content of a table, or what it was before a batch; no rows if nothing is published.

    ``schema`` names the columns besides the slot, which comes last.
    """
    full = f"{schema}, {SLOT} long"
    try:
        listed = spark.read.schema(_LISTED).parquet(f"{path}/published/batch-*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)
    if before is not None:
        listed = listed.where(F.col("batch_id") < before)
    current = listed.groupBy(SLOT).agg(F.max(F.struct("batch_id", "filled")).alias("newest")) \
        .where("newest.filled").select("newest.batch_id", SLOT).collect()  # one row per slot
    if not current:
        return spark.createDataFrame([], full)
    folders = [f"{path}/data/batch_id={batch_id}/{SLOT}={slot}" for batch_id, slot in current]
    return spark.read.schema(full).option("basePath", f"{path}/data").parquet(*folders).drop("batch_id")


def add_to_slots(rows: DataFrame, path: str, batch_id: int) -> list[int]:
    """Add a batch's rows, which carry their ``slot``, to a log that is read slot by slot; returns the slots.

    Rows of a slot are brought together first, so a batch adds one file to each slot rather than one for every task.
    """
    touched = [row[0] for row in rows.select(SLOT).distinct().collect()]
    rows.repartition(SLOT).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(SLOT, "batch_id").parquet(path)
    return touched


def read_added(spark: SparkSession, path: str, slots: list[int], schema: str) -> DataFrame:
    """All rows that batches have added to some slots, with their ``batch_id``; other slots are not opened."""
    return spark.read.schema(f"{schema}, {SLOT} long, batch_id long").option("basePath", path) \
        .parquet(*[f"{path}/{SLOT}={slot}" for slot in slots])
