"""Wide-column tables as long DataFrames of versioned cells.

A cell is ``(row_key, family, qualifier, value, version)``.  Writes append
cells; reads keep the newest version of each (row, column).  Row keys compare
in byte order, which is how Spark compares strings, so key ranges and pages
follow the same order a sorted key-value store uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomspark.operators.ranking import global_positions

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]
COLUMN_KEY = ["row_key", "family", "qualifier"]


def rows_to_cells(df: DataFrame, key: Column, columns: dict[tuple[str, str], Column], version: int | Column = 1) -> DataFrame:
    """Unpivot rows into cells, one per (family, qualifier) with a non-null value."""
    v = F.lit(version) if isinstance(version, int) else version
    entries = F.array(*[F.struct(F.lit(f).alias("family"), F.lit(q).alias("qualifier"),
                                 c.cast("string").alias("value")) for (f, q), c in columns.items()])
    return df.select(key.alias("row_key"), F.explode(entries).alias("c"), v.cast("bigint").alias("version")) \
        .filter(F.col("c.value").isNotNull()) \
        .select("row_key", "c.family", "c.qualifier", "c.value", "version")


def put_cells(*writes: DataFrame) -> DataFrame:
    """Apply writes and keep the newest version of each cell (ties: the larger value).

    ``max`` over (version, value) is a partial aggregation, so a row written
    many times is reduced before the shuffle.
    """
    cells = writes[0].select(*CELL_COLUMNS)
    for w in writes[1:]:
        cells = cells.unionByName(w.select(*CELL_COLUMNS))
    return latest_cells(cells)


def latest_cells(cells: DataFrame) -> DataFrame:
    """Newest version of each (row, family, qualifier)."""
    newest = F.max(F.struct("version", "value"))
    return cells.groupBy(*COLUMN_KEY).agg(newest.alias("_n")) \
        .select(*COLUMN_KEY, F.col("_n.value").alias("value"), F.col("_n.version").alias("version"))


def get_row(cells: DataFrame, key: str, family: str | None = None, qualifier: str | None = None) -> DataFrame:
    """Cells of one row, optionally narrowed to a family and qualifier."""
    cond = F.col("row_key") == key
    if family is not None:
        cond = cond & (F.col("family") == family)
    if qualifier is not None:
        cond = cond & (F.col("qualifier") == qualifier)
    return cells.filter(cond)


def scan_range(cells: DataFrame, start: str | None = None, stop: str | None = None) -> DataFrame:
    """Cells of row keys in ``[start, stop)`` in byte order; either bound may be open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= start)
    if stop is not None:
        cond = cond & (F.col("row_key") < stop)
    return cells.filter(cond)


def filter_row_keys(cells: DataFrame, op: str, value: str) -> DataFrame:
    """Row-key comparison (``=``, ``!=``, ``<``, ``<=``, ``>``, ``>=``) or ``prefix``."""
    k = F.col("row_key")
    ops = {"=": k == value, "!=": k != value, "<": k < value, "<=": k <= value, ">": k > value,
           ">=": k >= value, "prefix": k.startswith(value)}
    return cells.filter(ops[op])


def filter_cells(cells: DataFrame, part: str, text: str) -> DataFrame:
    """Cells whose ``family``, ``qualifier`` or ``value`` contains ``text``, ignoring case."""
    return cells.filter(F.lower(F.col(part)).contains(text.lower()))


def filter_rows_by_column(cells: DataFrame, family: str, qualifier: str, value: str,
                          keep_missing: bool = True, exclude_column: bool = False) -> DataFrame:
    """Whole rows whose (family, qualifier) cell equals ``value``.

    Rows lacking the column are kept when ``keep_missing``.  Implemented as an
    anti-join on the keys that fail (or a semi-join on the keys that pass), so
    no row is ever regrouped.
    """
    col_cells = cells.filter((F.col("family") == family) & (F.col("qualifier") == qualifier))
    if keep_missing:
        failing = col_cells.filter(~F.col("value").eqNullSafe(F.lit(value))).select("row_key")
        out = cells.join(failing, "row_key", "left_anti")
    else:
        passing = col_cells.filter(F.col("value") == value).select("row_key")
        out = cells.join(passing, "row_key", "left_semi")
    if exclude_column:
        out = out.filter(~((F.col("family") == family) & (F.col("qualifier") == qualifier)))
    return out


def delete_newest(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Remove the newest version of each targeted (row, family, qualifier); older versions show again."""
    # One aggregation finds the targeted cells and their newest versions, so only the removal itself needs a join.
    marked = cells.select(*COLUMN_KEY, "version", F.lit(False).alias("_target")).unionByName(
        targets.select(*COLUMN_KEY, F.lit(None).cast(cells.schema["version"].dataType).alias("version"), F.lit(True).alias("_target")))
    newest = marked.groupBy(*COLUMN_KEY).agg(F.max("version").alias("version"), F.max("_target").alias("_target")) \
        .filter("_target").drop("_target")
    return cells.join(newest, [*COLUMN_KEY, "version"], "left_anti")


def copy_columns(cells: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Only the listed (family, qualifier) cells; rows with none of them vanish."""
    cond = F.lit(False)
    for f, q in columns:
        cond = cond | ((F.col("family") == f) & (F.col("qualifier") == q))
    return cells.filter(cond)


def export_sorted_cells(cells: DataFrame, path: str) -> None:
    """Write cells as key-ranged files, each sorted by (row, family, qualifier), as a bulk load expects."""
    cells.repartitionByRange("row_key").sortWithinPartitions(*COLUMN_KEY) \
        .write.mode("overwrite").parquet(path)


def cells_to_rows(cells: DataFrame, columns: dict[str, tuple[str, str, str]]) -> DataFrame:
    """One typed row per row key; ``columns`` maps name to (family, qualifier, type).

    Conditional aggregation over the newest cells, so no distinct-value pass is
    needed the way ``pivot`` would run one; unparsable values become null.
    """
    aggs = []
    for name, (f, q, t) in columns.items():
        v = F.max(F.when((F.col("family") == f) & (F.col("qualifier") == q), F.col("value")))
        aggs.append((v if t == "string" else v.try_cast(t)).alias(name))
    return cells.groupBy("row_key").agg(*aggs)


def page_rows(cells: DataFrame, size: int, page: int | None = None, after: str | None = None) -> DataFrame:
    """All cells of one page of row keys in byte order: page ``page`` (from 1) or the keys after ``after``."""
    keys = cells.select("row_key").distinct()
    if after is not None:
        chosen = keys.filter(F.col("row_key") > after).orderBy("row_key").limit(size)
    else:
        ranked = global_positions(keys, [F.col("row_key").asc()], "_pos")
        first = (page - 1) * size + 1
        chosen = ranked.filter((F.col("_pos") >= first) & (F.col("_pos") < first + size)).select("row_key")
    return cells.join(chosen, "row_key", "left_semi")


def filter_all(cells_df: DataFrame, row_filters: list | None = None, cell_filters: list[Column] | None = None) -> DataFrame:
    """AND of several filters: row-level filters (functions of the cell table) first, then cell predicates."""
    out = cells_df
    for f in row_filters or []:
        out = f(out)
    for pred in cell_filters or []:
        out = out.filter(pred)
    return out
