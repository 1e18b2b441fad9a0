"""Strict JSON validation using Spark's variant type.

``from_json`` is too lenient for validation: it coerces numbers to strings or timestamps and drops
decimal places beyond the target scale. These expressions check the raw values entirely in the JVM.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from keelson.functions.columns import constant_map

# Maps variant type names to JSON types.
_KINDS = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}Z\z"
# From the end of the previous match, captures the text before the next unquoted number, then the number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def parse_json_object(text: Column) -> Column:
    """Parse ``text`` into a map of variants, or null unless it is exactly one JSON object.

    The parser ignores content after the first value. To detect it, the text is wrapped in an array
    and followed by a sentinel, which must parse as the second element.
    """
    sentinel = xxhash64(text)

    def extract_fields(wrapped: Column) -> Column:
        is_single_value = try_variant_get(wrapped, "$[1]", "bigint") == sentinel
        return when(
            is_single_value, try_variant_get(wrapped, "$[0]", "map<string, variant>")
        )

    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    return _evaluate_once(wrapped, extract_fields)


def json_kind(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    return constant_map(_KINDS)[regexp_extract(schema_of_variant(value), r"^\w+", 0)]


def fits_type(
    column_type: DataType, text: Column, key: Column, value: Column
) -> Column:
    """Check that the variant ``value``, at ``key`` in ``text``, fits ``column_type`` losslessly."""
    variant_type = schema_of_variant(value)
    match column_type:
        case StringType() | LongType() | BooleanType():
            return variant_type == column_type.simpleString().upper()
        case DoubleType():
            return json_kind(value) == "number"
        case TimestampType():
            return (
                value.cast("string").rlike(_TIMESTAMP_PATTERN)
                & value.try_cast(column_type).isNotNull()
            )
        case DecimalType():
            # Numbers with an exponent or too many digits parse as doubles and may lose precision.
            number_text = when(
                variant_type == "DOUBLE", _raw_number_text(text, key)
            ).otherwise(to_json(value))
            is_exact = _evaluate_once(
                number_text, lambda literal: _fits_decimal(column_type, literal)
            )
            return (json_kind(value) == "number") & is_exact
    raise TypeError(f"No JSON value is defined to fit {column_type.simpleString()}")


def _raw_number_text(text: Column, key: Column) -> Column:
    """Extract the raw numeric literal at ``key`` by quoting all numbers before parsing."""
    return from_json(
        regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"'), "map<string, string>"
    )[key]


def _fits_decimal(decimal_type: DecimalType, number_text: Column) -> Column:
    """Check that a JSON numeric literal fits the precision and scale of ``decimal_type``."""
    digits = regexp_replace(number_text, r"[eE].*|[-.]", "")
    significant = rtrim(digits, lit("0"))
    trailing_zeros = length(digits) - length(significant)
    exponent = zeroifnull(
        regexp_extract(number_text, r"[eE](.*)", 1).try_cast("double")
    )
    scale = (
        length(regexp_extract(number_text, r"\.(\d+)", 1)) - trailing_zeros - exponent
    )
    return number_text.try_cast(decimal_type).isNotNull() & (
        (significant == "") | (scale <= decimal_type.scale)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]
