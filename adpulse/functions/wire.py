"""Decoding and encoding of topic messages.

A message value is one UTF-8 JSON object with the eight event fields.  A value
that is not one complete JSON object yields an event whose fields are all NULL;
a field written with the wrong JSON type is NULL while the other fields survive.
Each value is parsed once, into fields that still know their JSON type; the typed
event and the reason for a reject both come from that parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.schemas import EVENT_COLUMNS, EVENT_SCHEMA

# Event time format on the wire: wall-clock UTC, second precision, no zone.
TS_PATTERN = "yyyy-MM-dd HH:mm:ss"

# JSON white space, trimmed before the object shape check.
_JSON_SPACE = " \t\r\n"

# Fields keep their JSON type until they are read.
_ELEMENTS = f"array<struct<{', '.join(f'{n}: variant' for n in EVENT_COLUMNS)}>>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Reasons a message cannot yield a complete timed event, in the order they
# are tested.
REJECT_REASONS = ["empty", "not_json", "bad_field", "bad_time"]


def value_text(value: Column) -> Column:
    """The message value as text (bytes are kept as they are)."""
    return value.cast("string")


def is_empty_value(value: Column) -> Column:
    """True when the value is NULL or has zero bytes."""
    return value.isNull() | (F.length(value) == 0)


def parse_event(text: Column) -> Column:
    """Struct of the eight event fields as variants, NULL when the value is no object.

    Spark's JSON reader accepts invalid UTF-8 inside strings and ignores what
    follows the first value.  The text is therefore checked first and then parsed
    as the head of a two-element array, which only one complete object can give.
    """
    body = F.btrim(text, F.lit(_JSON_SPACE))
    shaped = F.is_valid_utf8(text) & body.startswith("{") & body.endswith("}")
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), _ELEMENTS, _STRICT)
    # A one-element array gives the parse a name inside the expression.
    whole = F.filter(F.array(elements), lambda e: F.size(e) == 2)
    return F.when(shaped, F.get(F.get(whole, F.lit(0)), F.lit(0)))


def typed_field(event: Column, name: str) -> Column:
    """One event field in its own type, NULL when written as another JSON type."""
    value = event.getField(name)
    kind = F.schema_of_variant(value)
    if isinstance(EVENT_SCHEMA[name].dataType, T.StringType):
        return F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
    return F.when(kind == "BIGINT", F.try_variant_get(value, "$", "int"))


def _has_bad_field(event: Column) -> Column:
    """Whether a field is present and not null, but not of its type."""
    bad = F.lit(False)
    for name in EVENT_COLUMNS:
        present = F.coalesce(F.schema_of_variant(event.getField(name)) != "VOID", F.lit(False))
        bad = bad | (present & typed_field(event, name).isNull())
    return bad


def parse_event_time(ts: Column) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` parse; any other form gives NULL."""
    return F.try_to_timestamp(ts, F.lit(TS_PATTERN))


def format_event_time(ts: Column) -> Column:
    """Event time back to its wire text form."""
    return F.date_format(ts, TS_PATTERN)


def event_columns(event: Column) -> list[Column]:
    """Decoded event fields plus ``event_time`` from a parsed struct."""
    fields = [typed_field(event, n).alias(n) for n in EVENT_COLUMNS if n != "ts"]
    return fields + [parse_event_time(typed_field(event, "ts")).alias("event_time")]


def reject_reason(value: Column, event: Column) -> Column:
    """First reason a message cannot become a complete timed event, else NULL.

    ``event`` is the parsed value.  ``empty``: NULL or zero bytes.  ``not_json``:
    not one complete JSON object (invalid UTF-8 included).  ``bad_field``: a
    present, non-null field of the wrong JSON type.  ``bad_time``: ``ts`` missing,
    null or not ``yyyy-MM-dd HH:mm:ss``.
    """
    return (
        F.when(is_empty_value(value), F.lit("empty"))
        .when(event.isNull(), F.lit("not_json"))
        .when(_has_bad_field(event), F.lit("bad_field"))
        .when(parse_event_time(typed_field(event, "ts")).isNull(), F.lit("bad_time"))
    )


def encode_value(cols: dict[str, Column] | None = None) -> Column:
    """UTF-8 JSON object with the eight event fields in wire order.

    NULL fields are written as ``null``; there is no white space.  ``cols``
    maps field names to expressions; missing names use the column itself.
    """
    cols = cols or {}
    fields = [cols.get(n, F.col(n)).alias(n) for n in EVENT_COLUMNS]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def encode_key(job_id: Column) -> Column:
    """Message key: the job id as decimal UTF-8 text, NULL without one."""
    return job_id.cast("string").cast("binary")
