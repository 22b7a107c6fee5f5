"""Strict JSON parsing and typing on top of Spark's VARIANT type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col

# Puts one space after every comma and colon that lies outside a JSON string, turning
# compact JSON into the spaced style a Python json.dumps writer produces.
_SPACING_PATTERN = r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^",:])*+[,:])'

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def strict_json(text) -> Column:
    """Parse text as exactly one strict JSON value, else null.

    ``try_parse_json`` already rejects single quotes, NaN and leading zeros, but it
    ignores text after the first value. Wrapping the text once in an array and once
    in an object catches that: trailing text survives only if it closes the wrapper,
    and it cannot close both ``]`` and ``}``.
    """
    t = _col(text)
    as_array = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    single = (
        as_array.isNotNull()
        & as_member.isNotNull()
        & (F.schema_of_variant(as_array).startswith("ARRAY"))
        & F.try_variant_get(as_array, "$[1]", "variant").isNull()
        & F.try_variant_get(as_array, "$[0]", "variant").isNotNull()
    )
    return F.when(single, F.try_variant_get(as_array, "$[0]", "variant"))


def json_type(v) -> Column:
    """Type name of a VARIANT value: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DOUBLE, DECIMAL(p,s), VOID..."""
    return F.schema_of_variant(_col(v))


def is_object(v) -> Column:
    return json_type(v).startswith("OBJECT")


def member(v, path: str) -> Column:
    """The VARIANT at a JSON path, or null when absent."""
    return F.try_variant_get(_col(v), path, "variant")


def string_member(v, path: str) -> Column:
    """A member's value when it is a JSON string, else null."""
    m = member(v, path)
    return F.when(json_type(m) == "STRING", F.try_variant_get(m, "$", "string"))


def integer_member(v, path: str) -> Column:
    """A member's value when it is a JSON integer (no decimal point or exponent) that fits a bigint."""
    m = member(v, path)
    return F.when(json_type(m).isin(*_INTEGER_TYPES), F.try_variant_get(m, "$", "bigint"))


def number_member(v, path: str) -> Column:
    """A member's value as a double when it is any JSON number, else null."""
    m = member(v, path)
    t = json_type(m)
    numeric = t.isin(*_INTEGER_TYPES) | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT")
    return F.when(numeric, F.try_variant_get(m, "$", "double"))


def number_or_numeric_string(v, path: str) -> Column:
    """A number, or a string that reads as one (``'1.5'``, ``'2e-05'``), as a double."""
    m = member(v, path)
    as_text = F.try_variant_get(m, "$", "string")
    numeric_text = as_text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    return F.coalesce(
        number_member(v, path),
        F.when((json_type(m) == "STRING") & numeric_text, F.trim(as_text).try_cast("double")),
    )


def spaced_json(compact) -> Column:
    """Add one space after each comma and colon outside strings of compact JSON text."""
    return F.regexp_replace(_col(compact), _SPACING_PATTERN, "$1 ")


def variant_to_spaced_json(v) -> Column:
    """Serialise a VARIANT as JSON text in the spaced style."""
    return spaced_json(F.to_json(_col(v)))
