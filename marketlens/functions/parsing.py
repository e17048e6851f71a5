"""Lenient parsing of text timestamps, decimals and JSON message payloads.

Everything here returns NULL for input it does not accept instead of raising,
so one bad vendor row never fails a job (the session runs in ANSI mode).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION = r"(\.\d{1,6})?"
_ZONE = r"(Z|[+-]\d{2}:\d{2})"
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}" + _FRACTION + _ZONE + r"\z"
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}" + _FRACTION + _ZONE + r"?\z"
PLAIN_DECIMAL_PATTERN = r"^[+-]?\d+(\.\d+)?\z"
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _zoned_to_timestamp(normalised: Column) -> Column:
    return F.try_to_timestamp(normalised, F.lit(_TS_FORMAT))


def parse_iso_instant(text: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.ffffff]`` with a required ``Z`` or ``+HH:MM`` zone."""
    t = _col(text)
    normalised = F.regexp_replace(t, "Z$", "+00:00")
    return F.when(t.rlike(ISO_INSTANT_PATTERN), _zoned_to_timestamp(normalised))


def parse_event_time(text: Column | str) -> Column:
    """Wall time read as UTC, with ``T`` or a blank between date and time.

    An optional fraction of up to six digits is kept; a trailing ``Z`` or
    ``+HH:MM``/``-HH:MM`` zone is applied; any other text gives NULL.
    """
    t = _col(text)
    with_t = F.regexp_replace(t, r"^(\d{4}-\d{2}-\d{2}) ", "$1T")
    zoned = (F.when(with_t.rlike(r"(Z|[+-]\d{2}:\d{2})$"), F.regexp_replace(with_t, "Z$", "+00:00"))
             .otherwise(F.concat(with_t, F.lit("+00:00"))))
    return F.when(t.rlike(EVENT_TIME_PATTERN), _zoned_to_timestamp(zoned))


def parse_plain_decimal(text: Column | str) -> Column:
    """A double when the text is an optionally signed plain decimal, else NULL."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    x = _col(c)
    return F.when(~F.isnan(x), x)


# ---------------------------------------------------------------- JSON payloads

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def json_variant(value: Column | str) -> Column:
    """The payload as a VARIANT when it is a UTF-8 JSON object and nothing else, else NULL.

    The text is parsed as the only element of an array, so anything after the object makes it invalid.
    """
    text = _col(value).cast("string")
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    single = F.try_variant_get(whole, "$[1]", "variant").isNull()
    is_object = F.is_valid_utf8(text) & text.rlike(r"^\s*\{") & text.rlike(r"\}\s*\z")
    return F.when(is_object & single, F.try_variant_get(whole, "$[0]", "variant"))


def _field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def json_string_field(v: Column, name: str) -> Column:
    """The field when it is a JSON string; NULL when missing, null or another type."""
    return F.when(_field_type(v, name) == F.lit("STRING"), F.try_variant_get(v, f"$.{name}", "string"))


def json_number_field(v: Column, name: str, spark_type: str = "double") -> Column:
    """The field when it is a JSON number; NULL when missing, null or another type."""
    kind = _field_type(v, name)
    is_number = kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(v, f"$.{name}", spark_type))


def decode_fields(payload: Column | str, text_fields: Sequence[str],
                  number_fields: Sequence[tuple[str, str]] = ()) -> list[Column]:
    """Typed columns for a parsed JSON payload, one per requested field.

    ``payload`` is a VARIANT column made by ``json_variant`` in an earlier
    projection, so the text is parsed once per row rather than once per field.
    Returns ``[is_object, field...]`` where ``is_object`` tells a decodable
    object from truncated JSON, an array, a scalar or NULL.
    """
    v = _col(payload)
    cols = [v.isNotNull().alias("is_object")]
    cols += [json_string_field(v, f).alias(f) for f in text_fields]
    cols += [json_number_field(v, f, t).alias(f) for f, t in number_fields]
    return cols
