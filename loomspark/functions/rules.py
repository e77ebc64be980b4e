"""Rule tables turned into Column expressions.

Rule tables are small and edited by hand.  Each job reads them when it is
planned (or, in a stream, at every micro-batch), collects them with a size
check, and embeds them as literal patterns so every regex compiles once per
task instead of once per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomspark.functions.text import any_whole_match
from loomspark.sources.tables import collect_bounded

FILTER, CLASSIFY, CRITICAL, BLACKLIST = "filter", "classify", "critical", "blacklist"

# Classification order: (flight_type, operation_type) with their labels.
CLASS_ORDER = [
    ((0, 0), ("National", "Query")),
    ((1, 0), ("International", "Query")),
    ((0, 1), ("National", "Book")),
    ((1, 1), ("International", "Book")),
]


@dataclass(frozen=True)
class MatchRules:
    """The four rule sets of a match-rule table.

    Patterns are plain values.  Listed addresses can be many, so they stay a table to join with.
    """

    filters: tuple[str, ...]
    classes: tuple[tuple[tuple[int, int], tuple[str, ...]], ...]
    critical: tuple[str, ...]
    blacklist: DataFrame

    @staticmethod
    def load(match_rules: DataFrame) -> "MatchRules":
        rows = collect_bounded(
            match_rules.where(F.col("rule_set") != BLACKLIST).select("rule_id", "rule_set", "expression", "flight_type",
                               "operation_type", "filter_type")
        )
        rows = sorted(rows, key=lambda r: r["rule_id"])
        filters = tuple(r["expression"] for r in rows if r["rule_set"] == FILTER and r["filter_type"] == 0)
        critical = tuple(r["expression"] for r in rows if r["rule_set"] == CRITICAL)
        blacklist = match_rules.where(F.col("rule_set") == BLACKLIST) \
            .select(F.trim("expression").alias("_listed")).where("_listed is not null").distinct()
        classes = tuple(
            (key, tuple(r["expression"] for r in rows
                        if r["rule_set"] == CLASSIFY and (r["flight_type"], r["operation_type"]) == key))
            for key, _ in CLASS_ORDER
        )
        return MatchRules(filters, classes, critical, blacklist)

    def is_filtered(self, request: Column) -> Column:
        """True when an active filter rule matches the whole request line."""
        return any_whole_match(request, list(self.filters))

    def is_critical(self, request: Column) -> Column:
        """True when a critical-page rule matches the whole request line."""
        return any_whole_match(request, list(self.critical))

    def flag_blacklisted(self, df: DataFrame, ip_col: str = "remote_addr") -> DataFrame:
        """Adds ``blacklisted``: true when the IP equals a listed address exactly."""
        return df.join(self.blacklist, df[ip_col] == F.col("_listed"), "left") \
            .withColumn("blacklisted", F.col("_listed").isNotNull()).drop("_listed")

    def classify(self, request: Column) -> tuple[Column, Column]:
        """(flight_type, behavior) labels of the first class whose rule matches; else Other/Other."""
        flight = F.lit("Other")
        behavior = F.lit("Other")
        for (key, patterns), (_, labels) in reversed(list(zip(self.classes, CLASS_ORDER))):
            if not patterns:
                continue
            hit = any_whole_match(request, list(patterns))
            flight = F.when(hit, F.lit(labels[0])).otherwise(flight)
            behavior = F.when(hit, F.lit(labels[1])).otherwise(behavior)
        return flight, behavior


def critical_patterns(match_rules: DataFrame) -> list[str]:
    """Expressions of the critical-page rules."""
    return list(MatchRules.load(match_rules).critical)
