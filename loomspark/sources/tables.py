"""Loading the named Parquet tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` as a DataFrame.

    Only the scan is declared here; filters and projections applied later are
    pushed into the Parquet reader by Catalyst.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def collect_bounded(df: DataFrame, max_rows: int = 10_000) -> list:
    """Collect a small rule or dictionary table to the driver, refusing large ones.

    Rule tables are edited by hand and stay small; turning them into literal
    Column expressions lets each regex compile once per task.  A table that
    grows past ``max_rows`` is an error rather than a silent driver overload.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"rule table has more than {max_rows} rows; refusing to collect it")
    return rows
