"""Parsing of stored geocoding responses.

Two response kinds are kept:

* Point-of-interest responses: ``{status, regeocode: {pois: [{id, businessarea,
  type, ...}]}}``; success is status "1" or the number 1. ``businessarea`` and
  ``type`` may be strings or JSON arrays (``[]`` marks "no value").
* Business-area lookups by coordinate: ``{status, result: {business, pois:
  [{tag}]}}``, possibly wrapped as a JSONP call; success is status 0.

Bodies are parsed into Spark's VARIANT type, which keeps each value's JSON
type, so a string and an array with the same text stay apart. Malformed bodies
parse to null and are skipped by the callers instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSONP_PREFIX = "renderReverse&&renderReverse("


def parse(c: Column) -> Column:
    """VARIANT of the JSON text, or null when it is not valid JSON."""
    return F.try_parse_json(c)


def vget(v: Column, path: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v, path, type_)


def json_kind(v: Column) -> Column:
    """Upper-case JSON type name of a variant value (STRING, BIGINT, ARRAY<...>, ...)."""
    return F.schema_of_variant(v)


def is_json_string(v: Column) -> Column:
    return F.coalesce(json_kind(v) == F.lit("STRING"), F.lit(False))


def is_json_number(v: Column) -> Column:
    return F.coalesce(
        json_kind(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
        | json_kind(v).startswith("DECIMAL"),
        F.lit(False),
    )


def as_text(v: Column) -> Column:
    """A JSON string as is; any other non-null value as its compact JSON text."""
    return F.when(is_json_string(v), vget(v, "$", "string")).otherwise(
        F.when(~F.is_variant_null(v), F.to_json(v))
    )


def number_equals(v: Column, n: int) -> Column:
    return F.coalesce(is_json_number(v) & (vget(v, "$", "double") == F.lit(float(n))), F.lit(False))


def poi_status_ok(status: Column) -> Column:
    """Success of a point-of-interest response: the string '1' or the number 1."""
    string_one = is_json_string(status) & (vget(status, "$", "string") == F.lit("1"))
    return F.coalesce(string_one, F.lit(False)) | number_equals(status, 1)


def unwrap_jsonp(body: Column) -> Column:
    """Removes an outer ``renderReverse&&renderReverse(...)`` wrapper if present."""
    n = len(JSONP_PREFIX)
    wrapped = body.startswith(JSONP_PREFIX) & body.endswith(")")
    inner = F.substring(body, F.lit(n + 1), F.length(body) - F.lit(n + 1))
    return F.when(wrapped, inner).otherwise(body)


def geo_status_ok(v: Column) -> Column:
    """Success of a business-area lookup: status is the number 0."""
    return number_equals(vget(v, "$.status"), 0)


def business_areas(body: Column) -> Column:
    """Business-area text of a lookup body; '' when the body is not a success.

    ``result.business`` with ',' turned into ';'; when that is empty or absent,
    the distinct non-empty ``pois[].tag`` values sorted and joined with ';'.
    """
    v = parse(unwrap_jsonp(body))
    business = F.translate(F.coalesce(vget(v, "$.result.business", "string"), F.lit("")), ",", ";")
    tag_list = F.coalesce(
        vget(v, "$.result.pois", "array<variant>"), F.array().cast("array<variant>")
    )
    tags = F.transform(tag_list, lambda p: vget(p, "$.tag", "string"))
    fallback = F.array_join(
        F.array_sort(F.array_distinct(F.filter(tags, lambda t: t.isNotNull() & (t != F.lit(""))))), ";"
    )
    areas = F.when(business != F.lit(""), business).otherwise(fallback)
    return F.when(geo_status_ok(v), areas).otherwise(F.lit(""))
