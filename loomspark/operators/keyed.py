"""Keyed-table updates as DataFrame transforms: insert, update, upsert and delete by key.

Each operation returns the new table; writing it back (or publishing it with a
dynamic partition overwrite) is the caller's choice.  All of them are
anti/semi joins plus a union, so they shuffle both sides once on the key and
never compare rows pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def insert_rows(base: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Base rows (status ``kept``), new keys added (``inserted``), and new rows whose key exists (``conflict``).

    Conflicting rows are reported, not applied.
    """
    inserted = new.join(base.select(*keys), keys, "left_anti").withColumn("status", F.lit("inserted"))
    conflicts = new.join(base.select(*keys), keys, "left_semi").withColumn("status", F.lit("conflict"))
    return base.withColumn("status", F.lit("kept")).unionByName(inserted).unionByName(conflicts)


def update_rows(base: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Replace rows whose key exists in ``base``; change rows with unknown keys are ignored."""
    applicable = changes.join(base.select(*keys), keys, "left_semi")
    return upsert_rows(base, applicable, keys)


def upsert_rows(base: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Insert or replace by key: the change row wins where both sides hold the key.

    Applying the same changes twice gives the same table.
    """
    return base.join(changes.select(*keys), keys, "left_anti").unionByName(changes.select(*base.columns))


def delete_rows(base: DataFrame, gone: DataFrame, keys: list[str]) -> DataFrame:
    """Remove rows whose key is listed in ``gone``; absent keys do nothing."""
    return base.join(gone.select(*keys), keys, "left_anti")
