"""String helpers shared by the request, record and dictionary jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_literal(col: Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty and trailing fields."""
    return F.split(col, "\\Q" + sep + "\\E", -1)


def field(fields: Column, index: int) -> Column:
    """0-based field of a split array; null when the array is too short."""
    return F.try_element_at(fields, F.lit(index + 1))


def whole_match(col: Column, pattern: str) -> Column:
    """True when ``pattern`` matches the entire text, as Java's ``matches`` does.

    ``\\A`` and ``\\z`` anchor at the true ends of the text, so a trailing line
    break cannot satisfy the pattern the way ``$`` would allow.
    """
    return col.rlike("\\A(?:" + pattern + ")\\z")


def any_whole_match(col: Column, patterns: list[str]) -> Column:
    """OR of :func:`whole_match` over literal patterns; false when there are none."""
    if not patterns:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [whole_match(col, p) for p in patterns])


def key_value_pairs(text: Column, pair_sep: str, kv_sep: str, trim_names: bool = True) -> Column:
    """Array of ``struct(name, value)`` from ``a=1&b=2``-style text.

    Each piece is split at its first ``kv_sep``; a piece without one has a null
    value.  Names are trimmed of spaces when ``trim_names`` is set.
    """
    pieces = split_literal(text, pair_sep)

    def to_pair(p: Column) -> Column:
        pos = F.instr(p, kv_sep)
        name = F.when(pos > 0, F.substring_index(p, kv_sep, 1)).otherwise(p)
        value = F.when(pos > 0, F.substring(p, pos + len(kv_sep), F.length(p)))
        if trim_names:
            name = F.trim(name)
        return F.struct(name.alias("name"), value.alias("value"))

    return F.transform(pieces, to_pair)


def first_value(pairs: Column, name: str) -> Column:
    """Value of the first pair called ``name`` (case-sensitive), else null."""
    hit = F.filter(pairs, lambda e: e["name"] == F.lit(name))
    return F.try_element_at(hit, F.lit(1))["value"]


def last_value(pairs: Column, name: Column | str) -> Column:
    """Value of the last pair called ``name``, else null."""
    target = F.lit(name) if isinstance(name, str) else name
    hit = F.filter(pairs, lambda e: e["name"] == target)
    return F.try_element_at(hit, F.lit(-1))["value"]


def upper_md5(col: Column) -> Column:
    """Upper-case hex MD5 of the UTF-8 text."""
    return F.upper(F.md5(col))


def try_cast(col: Column | str, data_type: str) -> Column:
    """Cast that yields null instead of failing on bad input."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(data_type)


def split_fields(df, col: str, sep: str, fields: list[tuple[str, int, str]]):
    """Typed columns from a delimited text column by position; negative positions count from the end.

    ``fields`` holds (name, 0-based position, type); a missing or unparsable
    field is null.
    """
    parts = split_literal(F.col(col), sep)
    out = []
    for name, pos, typ in fields:
        value = F.try_element_at(parts, F.lit(pos + 1 if pos >= 0 else pos))
        out.append((value if typ == "string" else value.try_cast(typ)).alias(name))
    return df.select("*", *out)
