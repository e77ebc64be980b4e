"""Parse rules: where a request's search or booking fields sit, and their extraction.

A parse rule names a behaviour (query or booking), an HTTP method, a request
pattern, the body kind (URL query, form, JSON, XML) and a path for each field:
a parameter name, a ``$.`` JSON path or a ``/page/...`` XPath.  Rules are a
small hand-edited table, collected with a size check and compiled into one
``CASE`` expression per field, so extraction is a projection with no join.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomspark.functions.requests import url_query
from loomspark.functions.text import key_value_pairs, last_value, upper_md5, whole_match
from loomspark.sources.tables import collect_bounded

SEARCH_FIELDS = ["dep_city", "arr_city", "flight_date", "adult_num", "child_num", "infant_num",
                 "country", "travel_type"]
SEARCH_PATHS = {f: "query_" + f for f in SEARCH_FIELDS}

BOOKING_PATHS = {
    "user_id": "book_user_id", "guest_id": "book_un_user_id", "psg_last": "book_psg_name",
    "psg_first": "book_psg_fir_name", "psg_type": "book_psg_type", "id_type": "book_id_type",
    "id_card": "book_id_card", "contact_name": "book_contract_name", "contact_phone": "book_contract_phone",
    "dep_city": "book_dep_city", "arr_city": "book_arr_city", "flight_date": "book_flight_date",
    "flight_no": "book_flight_no", "cabin": "book_cabin",
}
BOOKING_LISTS = {"psg_last", "psg_first", "psg_type", "id_type", "id_card"}

@dataclass(frozen=True)
class ParseRule:
    rule_id: int
    behavior_type: int
    pattern: str
    method: str
    form_field: str | None
    is_normal_get: bool
    is_normal_form: bool
    is_application_json: bool
    is_json: bool
    is_xml: bool
    position: int
    paths: dict = dc_field(default_factory=dict, hash=False)


def load_parse_rules(parse_rules: DataFrame) -> list[ParseRule]:
    """Collect the parse-rule table, highest position first."""
    out = []
    for r in collect_bounded(parse_rules):
        d = r.asDict()
        paths = {k: d.get(k) for k in list(SEARCH_PATHS.values()) + list(BOOKING_PATHS.values())}
        out.append(ParseRule(d["rule_id"], d["behavior_type"], d["request_match_expression"], d["request_method"],
                             d["form_data_field"], bool(d["is_normal_get"]), bool(d["is_normal_form"]),
                             bool(d["is_application_json"]), bool(d["is_json"]), bool(d["is_xml"]),
                             d["position"], paths))
    return sorted(out, key=lambda r: (r.position, r.rule_id), reverse=True)


def matching_rule_id(rules: list[ParseRule], behavior: Column, method: Column, request: Column) -> Column:
    """Id of the fitting rule with the highest position, else null.

    A rule fits when its behaviour equals the request's, its method equals the
    request method ignoring case, and its pattern matches the whole request line.
    """
    behavior_id = F.when(behavior == "Query", F.lit(0)).when(behavior == "Book", F.lit(1))
    result = F.lit(None).cast("bigint")
    for rule in reversed(rules):  # lowest position first, so the highest ends up outermost
        fits = (behavior_id == F.lit(rule.behavior_type)) & (F.upper(method) == F.lit((rule.method or "").upper())) \
            & whole_match(request, rule.pattern)
        result = F.when(fits, F.lit(rule.rule_id).cast("bigint")).otherwise(result)
    return result


# ---------------------------------------------------------------- document access

#: Element put around a body to check it, and the private-use character that stands in empty nodes.
WRAPPER = "whole-request-body"
EMPTY_NODE = "\ue000"


def xml_ok(body: Column) -> Column:
    """Whether ``body`` is one well-formed XML document.

    XPath functions fail the whole job on malformed input, so they only run on
    bodies a permissive XML parse accepts.  That parse stops at the end of the first
    element; inside an outer element it covers the whole body, and a second root or text
    beside the root can be counted.
    """
    inside = F.regexp_replace(body, r"^\s*<\?xml[^>]*\?>", "")
    wrapped = F.concat(F.lit(f"<{WRAPPER}>"), inside, F.lit(f"</{WRAPPER}>"))
    parsed = F.from_xml(wrapped, "x string, _bad string",
                        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad"})
    one_root = F.lit(f"count(/{WRAPPER}/*) = 1 and not(/{WRAPPER}/text()[normalize-space()])")
    whole = body.isNotNull() & ~body.contains(WRAPPER) & parsed["_bad"].isNull()
    return F.when(whole, F.xpath_boolean(wrapped, one_root)).otherwise(False)


def xml_text(body: Column, path: str, ok: Column) -> Column:
    """Text of the first node at ``path``; null when absent or the body is not XML."""
    return F.when(ok & F.xpath_boolean(body, F.lit(path)), F.xpath_string(body, F.lit(path)))


def xml_texts(body: Column, path: str, ok: Column) -> Column:
    """Texts of all nodes at ``path`` in document order; null when absent or the body is not XML.

    An empty node gives an empty text, so lists of the same parent keep their positions.
    """
    tag = path.rsplit("/", 1)[-1]
    filled = F.regexp_replace(body, rf"<{tag}(?:\s[^<>]*)?(?:/>|></{tag}>)", f"<{tag}>{EMPTY_NODE}</{tag}>")
    texts = F.transform(F.xpath(filled, F.lit(path + "/text()")), lambda text: F.replace(text, F.lit(EMPTY_NODE), F.lit("")))
    return F.when(ok & F.xpath_boolean(body, F.lit(path)), texts)


def json_value(doc: Column, path: str) -> Column:
    """Scalar at a ``$.`` path (objects and arrays come back as JSON text)."""
    return F.get_json_object(doc, path)


def json_values(doc: Column, path: str) -> Column:
    """Values at a path with one ``[*]`` step, as an array in document order."""
    if "[*]" not in path:
        one = F.get_json_object(doc, path)
        return F.when(one.isNotNull(), F.array(one))
    prefix, rest = path.split("[*]", 1)
    items = F.from_json(F.get_json_object(doc, prefix), "array<string>")
    if not rest:
        return items
    return F.transform(items, lambda e: F.get_json_object(e, "$" + rest))


# ---------------------------------------------------------------- search

def prepare_documents(df: DataFrame, rules: list[ParseRule], rule_id: str, request: str, body: str,
                      behavior_type: int) -> tuple[DataFrame, dict]:
    """Add per-row helper columns shared by every field of one behaviour's rules.

    The URL and form pairs, each JSON rule's decoded document and the XML
    guard are computed once per row (and the guard only for rows an XML rule
    picked), instead of once per extracted field.
    """
    mine = [r for r in rules if r.behavior_type == behavior_type]
    rid = F.col(rule_id)
    ctx = {"rules": mine, "rule_id": rid}
    df = df.withColumn("_qpairs", key_value_pairs(url_query(F.col(request)), "&", "=", trim_names=False)) \
        .withColumn("_bpairs", key_value_pairs(F.col(body), "&", "=", trim_names=False))
    xml_ids = [r.rule_id for r in mine if r.is_xml]
    df = df.withColumn("_xml_ok", F.when(rid.isin(xml_ids), xml_ok(F.col(body))).otherwise(F.lit(False))
                       if xml_ids else F.lit(False))
    for r in mine:
        if r.is_json and not r.is_xml:
            if behavior_type == 1:
                doc = booking_document(r, F.col(body), F.col("_bpairs"))
            elif r.is_application_json or not r.form_field:
                doc = F.col(body)
            else:
                doc = F.try_url_decode(last_value(F.col("_bpairs"), r.form_field))
            df = df.withColumn(f"_doc_{r.rule_id}", F.when(rid == F.lit(r.rule_id), doc))
    ctx.update(body=F.col(body), qpairs=F.col("_qpairs"), bpairs=F.col("_bpairs"), ok_xml=F.col("_xml_ok"))
    return df, ctx


HELPER_COLUMNS_PREFIXES = ("_qpairs", "_bpairs", "_xml_ok", "_doc_")


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(HELPER_COLUMNS_PREFIXES)])


def _search_field(rule: ParseRule, path: str | None, ctx: dict) -> Column:
    if path is None:
        return F.lit(None).cast("string")
    if rule.is_xml:
        return xml_text(ctx["body"], path, ctx["ok_xml"])
    if rule.is_json:
        return json_value(F.col(f"_doc_{rule.rule_id}"), path)
    if rule.is_normal_get:
        return F.try_url_decode(last_value(ctx["qpairs"], path))
    if rule.is_normal_form:
        return F.try_url_decode(last_value(ctx["bpairs"], path))
    return F.lit(None).cast("string")


def search_fields(ctx: dict) -> Column:
    """Struct of the eight search fields extracted by the request's rule (see :func:`prepare_documents`)."""
    out = []
    for name in SEARCH_FIELDS:
        value = F.lit(None).cast("string")
        for rule in ctx["rules"]:
            value = F.when(ctx["rule_id"] == F.lit(rule.rule_id),
                           _search_field(rule, rule.paths.get(SEARCH_PATHS[name]), ctx)).otherwise(value)
        out.append(value.cast("string").alias(name))
    return F.struct(*out)


# ---------------------------------------------------------------- booking

def booking_document(rule: ParseRule, body: Column, body_pairs: Column) -> Column:
    """The JSON document a booking rule reads: the body, or its form field with one outer [ ] removed."""
    if rule.is_application_json or not rule.form_field:
        doc = body
    else:
        field_value = F.try_url_decode(last_value(body_pairs, rule.form_field))
        doc = F.regexp_replace(field_value, "(?s)^\\s*\\[(.*)\\]\\s*$", "$1")
    return F.replace(doc, F.lit("\\x22"), F.lit('"'))


def _booking_field(rule: ParseRule, name: str, ctx: dict) -> Column:
    path = rule.paths.get(BOOKING_PATHS[name])
    is_list = name in BOOKING_LISTS
    if path is None:
        return F.lit(None).cast("array<string>" if is_list else "string")
    if rule.is_xml:
        return xml_texts(ctx["body"], path, ctx["ok_xml"]) if is_list else xml_text(ctx["body"], path, ctx["ok_xml"])
    doc = F.col(f"_doc_{rule.rule_id}")
    return json_values(doc, path) if is_list else json_value(doc, path)


def booking_fields(ctx: dict) -> Column:
    """Struct of booking fields: passengers, contact (digested) and flight (see :func:`prepare_documents`)."""
    raw = {}
    for name in BOOKING_PATHS:
        is_list = name in BOOKING_LISTS
        value = F.lit(None).cast("array<string>" if is_list else "string")
        for rule in ctx["rules"]:
            value = F.when(ctx["rule_id"] == F.lit(rule.rule_id), _booking_field(rule, name, ctx)).otherwise(value)
        raw[name] = value
    first, last = raw["psg_first"], raw["psg_last"]
    names = F.when(first.isNull() & last.isNull(), F.lit(None).cast("array<string>")).otherwise(
        F.zip_with(F.coalesce(first, F.array().cast("array<string>")),
                   F.coalesce(last, F.array().cast("array<string>")),
                   lambda a, b: F.concat_ws("", a, b))
    )
    phone = F.substring_index(raw["contact_phone"], "/", 1)
    return F.struct(
        names.alias("passenger_names"),
        raw["psg_type"].alias("passenger_types"),
        raw["id_type"].alias("id_types"),
        F.transform(raw["id_card"], upper_md5).alias("id_cards"),
        F.substring_index(raw["contact_name"], "|", 1).alias("contact_name"),
        F.when(phone.isNotNull(), upper_md5(phone)).alias("contact_phone"),
        raw["dep_city"].alias("dep_city"), raw["arr_city"].alias("arr_city"),
        raw["flight_date"].alias("flight_date"), raw["flight_no"].alias("flight_no"),
        raw["cabin"].alias("cabin"),
        raw["user_id"].alias("user_id"), raw["guest_id"].alias("guest_id"),
    )


def trip_type_from_xml(body: Column) -> Column:
    """Trip type from an XML body's ``SEGTYPE`` node: S one-way, R round trip, else unknown."""
    seg = xml_text(body, "//SEGTYPE", xml_ok(body))
    return F.when(seg == "S", F.lit("OneWay")).when(seg == "R", F.lit("RoundTrip")).otherwise(F.lit("Unknown"))


#: One string and one simple value of a flat JSON object.
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_JSON_VALUE = _JSON_STRING + r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
_JSON_MEMBER = rf"\s*+({_JSON_STRING})\s*+:\s*+({_JSON_VALUE})\s*+"
_JSON_OBJECT = rf"^\s*+\{{(?:\s*+|{_JSON_MEMBER}(?:,{_JSON_MEMBER})*+)\}}\s*+$"


def _json_text(value: Column) -> Column:
    """Text of a simple JSON value: strings without quotes and escapes, others as written, null as null."""
    inner = F.substring(value, F.lit(2), F.length(value) - 2)
    unescaped = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>")[0]
    return F.when(value.startswith('"'), F.when(value.contains("\\"), unescaped).otherwise(inner)) \
        .when(value != "null", value)


def json_to_map(payload: Column) -> Column:
    """A flat JSON object as ``map<string,string>``; of equal names the last one counts.

    Anything else, an object with nested values or text around the object included, gives null.
    """
    def members(group: int) -> Column:
        return F.transform(F.regexp_extract_all(payload, F.lit(_JSON_MEMBER), F.lit(group)), _json_text)

    entries = F.arrays_zip(members(1).alias("name"), members(2).alias("text"))

    def last_of_each_name(found: Column) -> Column:
        return F.filter(found, lambda entry, i: ~F.exists(
            F.slice(found, i + 2, F.size(found)), lambda later: later["name"] == entry["name"]))

    # As an element of an array the members are read once, not again for each of them.
    return F.when(payload.rlike(_JSON_OBJECT), F.map_from_entries(F.transform(F.array(entries), last_of_each_name)[0]))


def cut_element(body: Column, tag: str) -> Column:
    """From the first ``<tag>`` to the first ``</tag>`` after it; null if there is no such stretch."""
    found = F.regexp_extract(body, f"(?s)<{tag}>.*?</{tag}>", 0)
    return F.when(found != "", found)


def xml_to_map(payload: Column, paths: dict[str, str]) -> Column:
    """Texts of repeated XML elements under a name and their number from 0, such as ``last0`` and ``last1``.

    Empty elements keep their number.  A document that is not well-formed gives null.
    """
    def numbered(name: str, texts: Column) -> Column:
        return F.transform(F.coalesce(texts, F.array().cast("array<string>")),
                           lambda text, i: F.struct(F.concat(F.lit(name), i.cast("string")).alias("name"), text.alias("text")))

    ok = xml_ok(payload)
    entries = [numbered(name, xml_texts(payload, path, ok)) for name, path in paths.items()]
    return F.when(ok, F.map_from_entries(F.flatten(F.array(*entries))))
