"""Strict parsers for external text input. Malformed values become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    size,
    trim,
    when,
    xxhash64,
)

from hailgrid.functions.columns import ColumnOrName, let, full_match, memoized

DECIMAL_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_finite(number: Column) -> Column:
    """Return whether a number is finite. False for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer (optional sign and ASCII digits), ignoring surrounding spaces."""
    trimmed = trim(text)
    return when(full_match(trimmed, r"[+-]?\d+"), trimmed).try_cast("bigint")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite double (optional sign, point and exponent), ignoring surrounding spaces."""
    trimmed = trim(text)
    number = when(full_match(trimmed, DECIMAL_NUMBER), trimmed).try_cast("double")
    return when(is_finite(number), number)


@memoized
def parse_json_object(text: ColumnOrName, fields: str) -> Column:
    """Parse text into a struct of `fields`; null unless the text is exactly one JSON object.

    Missing fields and fields of the wrong JSON type are null. `from_json` ignores trailing content
    after the first value, so the text is wrapped in an array with a sentinel holding its hash.
    The sentinel is parsed as the second of two elements only if there is no trailing content.
    """
    sentinel = xxhash64(text)
    wrapped = concat(
        lit("["), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    parsed = from_json(
        wrapped, f"ARRAY<STRUCT<{fields}, _seal BIGINT>>", _STRICT_JSON_OPTIONS
    )
    return let(
        parsed,
        lambda items: when(
            (size(items) == 2) & (get(items, 1)["_seal"] == sentinel),
            get(items, 0).dropFields("_seal"),
        ),
    )
