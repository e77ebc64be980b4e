"""Personal data in texts: exact rules for common kinds, and boosted trees for the rest.

E-mail addresses, IP addresses, card and phone numbers follow fixed rules.  High-recall patterns
then propose further spans, which may overlap: long mixed strings and long numbers.  Gradient-boosted
trees score them by format and context, and spans above a calibrated threshold are added.  The trees
are turned into column expressions, so whole texts are handled in one pass inside Spark's own engine, without
a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loomspark.session import reliable_checkpoint
from loomspark.sources.tables import read_table

#: Kinds in the order in which spans are listed, with the pattern of each.  Lookbehinds and possessive
#: repeats only spare attempts that must fail; they don't change which text matches.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSALS = {
    "secret": r"(?<![A-Za-z0-9_/+=-])(?=[A-Za-z_/+=-]*+[0-9])[A-Za-z0-9_/+=-]{16,}+",
    "number": r"(?<![0-9])[(]?[0-9][0-9\x20().-]{6,}[0-9]",
}
KINDS = [*RULES, *PROPOSALS]
PATTERNS = [*RULES.values(), *PROPOSALS.values()]
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
CREDENTIAL = r"(?i)(?:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?$"
FEATURES = ["length", "digits", "letters", "separators", "hexadecimal", "quoted", "assigned", "spaced"]

#: Private-use character put around matches to cut the text at them.
MARK, MARK_STAND_IN = "", ""
SpanModel = Callable[[Column], Column]
CHUNK = 512
CONTEXT = 24


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), lambda bound: use(bound)), 1)


def _matches(text: Column, kind: int) -> Column:
    """All matches of a kind's pattern with their places in code points, end exclusive."""
    cut = F.split(F.regexp_replace(text, PATTERNS[kind], f"{MARK}$0{MARK}"), MARK, -1)
    empty = F.array().cast("array<struct<kind:int,start:int,end:int,value:string>>")
    return _bind(cut, lambda pieces: F.when(F.size(pieces) > 1, _spans(pieces, kind)).otherwise(empty))


def _spans(pieces: Column, kind: int) -> Column:
    """Every second of ``pieces``, which is a match, with its place.

    Positions add up in chunks, so the work stays near linear when one text has very many matches.
    """
    numbers = F.sequence(F.lit(0), ((F.size(pieces) - 1) / CHUNK).cast("int"))

    def chunk(number: Column) -> Column:
        return F.slice(pieces, number * CHUNK + 1, CHUNK)

    lengths = F.transform(numbers, lambda n: F.aggregate(chunk(n), F.lit(0), lambda total, p: total + F.length(p)))
    starts = F.aggregate(lengths, F.array(F.lit(0)),
                         lambda found, size: F.concat(found, F.array(F.element_at(found, -1) + size)))
    empty = F.array().cast("array<struct<kind:int,start:int,end:int,value:string>>")

    def walk(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece)
        span = F.struct(F.lit(kind).alias("kind"), state["at"].alias("start"), end.alias("end"), piece.alias("value"))
        return F.struct(end.alias("at"), (~state["match"]).alias("match"),
                        F.when(state["match"], F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    return F.flatten(F.zip_with(
        numbers, F.slice(starts, 1, F.size(numbers)),
        lambda n, at: F.aggregate(chunk(n), F.struct(at.alias("at"), F.lit(False).alias("match"), empty.alias("found")),
                                  walk, lambda state: state["found"])))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def worth(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(place % 2 == 1, digit).otherwise(F.when(doubled > 9, doubled - 9).otherwise(doubled))

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), lambda total, place: total + worth(place)) % 10 == 0


def _is_valid(span: Column) -> Column:
    """Checks on what a rule's pattern matched; a match that fails is dropped."""
    value, count = span["value"], F.length(_digits(span["value"]))
    return (
        F.when(span["kind"] == 0, True)
        .when(span["kind"] == 1, value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
        .when(span["kind"] == 2, F.when(count.between(16, 19), _passes_luhn(_digits(value))).otherwise(False))
        .otherwise(count.between(8, 15)))


def _features(text: Column, span: Column) -> Column:
    """Format and context of a proposed span as a struct of numbers, with its weak label.

    A span counts as personal for training if a credential's name and an assignment stand before it.
    The trees see the shape of the value and its quotes, not that name.
    """
    value = span["value"]
    begin = F.greatest(span["start"] - CONTEXT, F.lit(0))
    before = F.substring(text, begin + 1, span["start"] - begin)
    after = F.substring(text, span["end"] + 1, F.lit(1))

    def number(column: Column, name: str) -> Column:
        return column.cast("double").alias(name)

    return F.struct(
        number(F.length(value), "length"), number(F.length(_digits(value)), "digits"),
        number(F.length(F.regexp_replace(value, "[^A-Za-z]", "")), "letters"),
        number(F.length(F.regexp_replace(value, "[A-Za-z0-9]", "")), "separators"),
        number(value.rlike("^[0-9A-Fa-f]+$"), "hexadecimal"),
        number(before.rlike("[\"']$") & after.isin('"', "'"), "quoted"),
        number(before.rlike("[=:]\\s{0,3}[\"']?$"), "assigned"), number(before.rlike("\\s$"), "spaced"),
        number(before.rlike(CREDENTIAL), "label"))


def _tree(lines: list[str], item: Column) -> Column:
    """The next tree in a model's printed form as an expression on features; reads lines from the front."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return F.lit(float(line.split(":")[1]))
    feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree(lines, item)
    lines.pop(0)  # Else
    return F.when(item[FEATURES[int(feature)]] <= float(limit), low).otherwise(_tree(lines, item))


def _score(printed_model: str, item: Column) -> Column:
    """Weighted sum of all trees."""
    total = F.lit(0.0)
    for tree in re.split(r"\n\s*Tree \d+ ", printed_model)[1:]:
        head, *lines = [line for line in tree.split("\n") if line.strip()]
        total = total + float(re.search(r"weight ([0-9.E-]+)", head)[1]) * _tree(lines, item)
    return total


def _proposals(text: Column) -> Column:
    """Spans of the high-recall patterns, each with its features as ``item``."""
    found = [_matches(text, kind) for kind in range(len(RULES), len(KINDS))]
    return F.transform(F.concat(*found), lambda span: F.struct(
        span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
        _features(text, span).alias("item")))


def _safe(text_col: str) -> Column:
    """Text without nulls and without the marking character, every code point in its place."""
    return F.translate(F.coalesce(F.col(text_col), F.lit("")), MARK, MARK_STAND_IN)


def fit_span_model(documents: DataFrame, text_col: str = "text", sample_rows: int = 50_000, trees: int = 8,
                   precision: float = 0.95) -> SpanModel | None:
    """Fit the trees on the proposed spans of all documents, and calibrate the threshold.

    Spans with equal features count as one weighted row.  At most about ``sample_rows`` such rows of personal
    spans and as many of others are used, and both sides weigh the same, so rare credentials are learnt
    in a corpus of any size.  The spans of a quarter of the documents are set aside; the threshold is the
    lowest score at which the spans chosen from it reach ``precision``.  Returns a condition on a struct of
    features, or None if there are no personal or no other spans to learn from, or no threshold will do.
    """
    aside = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    spans = documents.select(_safe(text_col).alias("text")).select(
        aside.alias("aside"), F.explode(_bind(F.col("text"), _proposals)).alias("span")).select("span.item.*", "aside")
    spans = reliable_checkpoint(spans.groupBy(*FEATURES, "label", "aside").agg(F.count("*").alias("n")))
    share = F.least(F.lit(1.0), F.lit(float(sample_rows)) / F.col("rows"))
    sizes = spans.where("not aside").groupBy("label").agg(F.count("*").alias("rows")).select("label", share.alias("share"))
    place = F.pmod(F.xxhash64(*FEATURES), F.lit(1_000_000)) / 1e6
    sample = reliable_checkpoint(spans.where("not aside").join(F.broadcast(sizes), "label").where(place < F.col("share")).repartition(2))
    counts = {r["label"]: r for r in sample.groupBy("label").agg(F.sum("n").alias("n"), F.count("*").alias("rows")).collect()}
    if len(counts) < 2:
        return None
    half = sum(r["rows"] for r in counts.values()) / 2
    weight = F.col("n") * F.when(F.col("label") == 1, half / counts[1.0]["n"]).otherwise(half / counts[0.0]["n"])
    inputs = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample.withColumn("weight", weight))
    model = GBTClassifier(maxIter=trees, maxDepth=3, seed=1, weightCol="weight").fit(inputs)
    printed = model.toDebugString
    tested = spans.where("aside").select(_score(printed, F.struct(*FEATURES)).alias("score"), "label", "n")
    best, right, total = None, 0, 0
    for row in tested.groupBy("score").agg(F.sum(F.col("label") * F.col("n")).alias("good"), F.sum("n").alias("n")).orderBy(F.desc("score")).collect():
        right, total = right + row["good"], total + row["n"]
        if right >= precision * total:
            best = row["score"]
    return None if best is None else lambda item: _score(printed, item) >= best


def find_personal_data(documents: DataFrame, span_model: SpanModel | None = None, text_col: str = "text",
                       spans_col: str = "spans") -> DataFrame:
    """Add ``spans_col``: an array of (kind, start, end), sorted, in code points with the end exclusive.

    ``kind`` numbers :data:`KINDS`.  Rule spans are always listed; proposed spans chosen by ``span_model``
    (see :func:`fit_span_model`) are added where they meet no rule span.  Null texts have no spans.
    """
    needed = {"email": "@", "ip": ".", "phone": "+"}

    def bare(span: Column) -> Column:
        return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"))

    def rule_spans(text: Column) -> Column:
        none = F.array().cast("array<struct<kind:int,start:int,end:int,value:string>>")
        return F.filter(F.concat(*[
            F.when(text.contains(needed[kind]), _matches(text, n)).otherwise(none) if kind in needed else _matches(text, n)
            for n, kind in enumerate(RULES)]), _is_valid)

    def added(text: Column, rules: Column) -> Column:
        apart = F.filter(_proposals(text), lambda x: ~F.exists(
            rules, lambda rule: (rule["start"] < x["end"]) & (x["start"] < rule["end"])))
        return F.transform(F.filter(apart, lambda x: F.exists(F.array(x["item"]), span_model)), bare)

    def all_spans(text: Column) -> Column:
        return _bind(rule_spans(text), lambda rules: F.array_sort(
            F.concat(F.transform(rules, bare), added(text, rules)) if span_model else F.transform(rules, bare)))

    return documents.withColumn(spans_col, _bind(_safe(text_col), all_spans))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first one counts."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    in_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replace(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        new = F.when(span["start"] >= state["at"], F.concat(kept, F.element_at(names, span["kind"] + 1))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["text"], new).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(in_place, start, replace, lambda state: F.concat(
        state["text"], F.substring(text, state["at"] + 1, F.length(text)))))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the rule spans, and all spans as text."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(documents, fit_span_model(documents)).drop("text")
    names = F.array(*[F.lit(kind) for kind in KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}")
              for n, kind in enumerate(RULES)]
    base = F.filter("spans", lambda s: s["kind"] < len(RULES))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
