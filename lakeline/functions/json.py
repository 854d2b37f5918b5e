"""JSON payload expressions, evaluated natively by Spark's variant parser.

A body counts as a lookup record only when the *whole* text is one JSON object.  Spark's
``try_parse_json`` stops after the first complete value and ignores what follows, so the body is
wrapped as ``[body,"<end marker>"]``: the wrapper parses to a two-element array ending in the marker
only when the body is exactly one JSON value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker appended after the body; it must come back as the second array element.
_END_MARKER = "lakeline:end-of-body:7f3a9c"


def _wrapped(body: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"' + _END_MARKER + '"]')))


def json_value(body: Column) -> Column:
    """The body's single JSON value as a variant, or null when the text is not exactly one value."""
    w = _wrapped(body)
    arr = F.try_variant_get(w, "$", "array<variant>")
    ok = (F.size(arr) == 2) & (F.try_variant_get(arr[1], "$", "string") == F.lit(_END_MARKER))
    return F.when(ok, arr[0])


def object_fields(body: Column) -> Column:
    """The top-level fields of a body that is exactly one JSON object, as ``map<string,variant>``.

    Null when the text is not valid JSON or is valid JSON of another kind.  ``{}`` gives an empty map.
    """
    return F.try_variant_get(json_value(body), "$", "map<string,variant>")


def field_text(fields: Column, key: str) -> Column:
    """A top-level field as decoded text; null when absent or JSON null."""
    return F.try_variant_get(fields[key], "$", "string")


def json_kind(value: Column) -> Column:
    """The JSON kind of a variant: string, number, boolean, object, array, or null for JSON null."""
    t = F.schema_of_variant(value)
    return (
        F.when(F.is_variant_null(value), F.lit(None).cast("string"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def to_timestamp_text(text: Column) -> Column:
    """ISO text, with or without fraction digits, read as a zone-less timestamp; null if unreadable."""
    return text.try_cast("timestamp_ntz")


def other_fields(fields: Column, known: list[str]) -> Column:
    """All fields except ``known``, each value written back as compact JSON text."""
    names = F.array(*[F.lit(k) for k in known])
    kept = F.map_filter(fields, lambda k, v: ~F.array_contains(names, k))
    return F.transform_values(kept, lambda k, v: F.to_json(v))


def stamp_fields(fields: Column, fetched_at_text: Column) -> Column:
    """Replace or add the ``fetched_at`` field and serialise the object as one line of JSON.

    Accents are written as they are, not escaped; every other field is kept.
    """
    rest = F.map_filter(fields, lambda k, v: k != F.lit("fetched_at"))
    # The ISO text holds no quote or backslash, so quoting it gives a valid JSON string.
    stamp = F.create_map(F.lit("fetched_at"), F.parse_json(F.concat(F.lit('"'), fetched_at_text, F.lit('"'))))
    return F.to_json(F.map_concat(rest, stamp))
