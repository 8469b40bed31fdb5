"""Payload text, permissive JSON decoding and JSON type inspection.

Decoding follows one rule set everywhere: a payload is UTF-8 JSON; the five
view fields are matched by exact name; a field that is missing, JSON null or of
the wrong form is null on its own; a payload that is not one JSON object (or is
led by a byte-order mark) gives nulls in all five fields.  Of a repeated member
the last one counts.  All of it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.schemas import VIEW_FIELDS, VIEW_SCHEMA

BYTE_ORDER_MARK = "﻿"

# Timestamps without an offset are UTC, whatever the session zone.
DECODE_OPTIONS = {"timeZone": "UTC", "mode": "PERMISSIVE"}
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_FIELDS_AS_SENT = "struct<" + ", ".join(f"{name}: variant" for name in VIEW_FIELDS) + ">"

# Seconds from the epoch that a timestamp in microseconds can hold.
MOST_SECONDS = (2**63 - 1) // 1_000_000

# ISO-8601 date and time with an optional fraction and an optional offset.
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_DATE_TIME = rf"\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?{_ZONE}?"

# One flat JSON object, without escapes, whose view fields all have the right form
# or are null.  Members are limited so that matching needs little stack.
_TEXT = r'[^"\\\x00-\x1f]*+"'
_WHOLE = r"(?:0|[1-9]\d{0,8})"
_MEMBER = (
    rf'"(?:view_id": ?"{_TEXT}|(?:start|end)_timestamp": ?"{_DATE_TIME}"|(?:banner|campaign)_id": ?{_WHOLE}'
    rf'|(?!(?:view|banner|campaign)_id"|(?:start|end)_timestamp"){_TEXT}: ?(?:"{_TEXT}|{_WHOLE})|{_TEXT}: ?null)'
)
PLAIN_VIEW = rf"^\{{{_MEMBER}(?:, ?{_MEMBER}){{0,30}}+\}}$"

# A view id sent as a number.  Its first quote cannot end a text: a colon or comma would follow.
_NUMBER_ID = r'("view_id"\s*+:\s*+)(-?\d[0-9.eE+-]*+)'


def as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_text(value) -> Column:
    """Binary payload as a string, bytes unchanged (used for decoding)."""
    return as_column(value).cast("string")


def readable_text(value) -> Column:
    """Binary payload as valid UTF-8 text; undecodable bytes become U+FFFD."""
    return F.make_valid_utf8(as_column(value).cast("string"))


def fields_as_sent(text) -> Column:
    """The view fields of one JSON object as VARIANTs, or null when the text is not exactly one object.

    A JSON parser stops after the first value and would miss text behind it.
    Inside brackets that text breaks the array or adds an element, unless it
    starts with ``]``; inside braces a ``]`` breaks the object.
    """
    text = as_column(text)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{_FIELDS_AS_SENT}>", STRICT_JSON)
    member = F.from_json(F.concat(F.lit('{"o":'), text, F.lit("}")), "o struct<view_id: string>", STRICT_JSON)
    only = F.transform(F.array(listed), lambda objects: F.when(F.size(objects) == 1, objects[0]))[0]
    return F.when(~text.contains("]") | member["o"].isNotNull(), only)


def decode_view(text) -> Column:
    """Struct of the five typed view fields decoded from JSON text, or null when the text is not exactly one object.

    Nearly all payloads are plain (see ``PLAIN_VIEW``) and take one typed
    parse; the rest have the JSON type of each field checked.
    """
    text = as_column(text)
    checked = F.transform(F.array(fields_as_sent(text)), lambda sent: F.when(sent.isNotNull(), _typed_fields(sent, text)))[0]
    return F.when(text.rlike(PLAIN_VIEW), F.from_json(text, VIEW_SCHEMA, DECODE_OPTIONS)).otherwise(checked)


def _typed_fields(sent: Column, text: Column) -> Column:
    readers = {"string": lambda value: _id_text(value, text), "timestamp": _time, "int": _integer}
    return F.struct(*(readers[f.dataType.simpleString()](sent[f.name]).alias(f.name) for f in VIEW_SCHEMA))


def _id_text(value: Column, text: Column) -> Column:
    kind = json_type(value)
    return F.when(kind == "string", F.try_variant_get(value, "$", "string")).when(kind == "number", number_id(text))


def number_id(text) -> Column:
    """The digits of a numeric view id just as they stand in the JSON text.

    Parsers turn ``1.50`` into ``1.5`` and round long numbers, which would give
    different ids one text; in quotes the digits pass unchanged.
    """
    quoted = F.regexp_replace(as_column(text), _NUMBER_ID, '$1"$2"')
    return F.from_json(quoted, "view_id string", STRICT_JSON)["view_id"]


def _integer(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "int"))


def _time(value: Column) -> Column:
    form = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    seconds = F.try_variant_get(value, "$", "bigint")
    zoned = F.when(text.rlike(f"{_ZONE}$"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when((form == "STRING") & text.rlike(f"^{_DATE_TIME}$"), F.try_to_timestamp(zoned)).when(
        (form == "BIGINT") & seconds.between(-MOST_SECONDS, MOST_SECONDS), F.timestamp_seconds(seconds)
    )


def view_columns(struct_col: str = "_view") -> list[Column]:
    return [F.col(f"{struct_col}.{name}").alias(name) for name in VIEW_FIELDS]


def all_members(text) -> Column:
    """The top-level members of a JSON object as a map of VARIANTs."""
    return F.from_json(as_column(text), "map<string, variant>", STRICT_JSON)


def is_json_object(text) -> Column:
    """True when the text is exactly one JSON object (a leading BOM is not JSON)."""
    return F.coalesce(as_column(text).rlike(PLAIN_VIEW), F.lit(False)) | fields_as_sent(text).isNotNull()


def json_type(variant) -> Column:
    """JSON type name of a VARIANT value: string, number, boolean, null, object or array.

    Null input (a member that is absent) gives null.
    """
    v = as_column(variant)
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )
