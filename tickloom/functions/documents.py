"""Parse untrusted JSON text without failing the job on malformed input.

Spark's parser stops after the first value, so two concatenated records would be accepted as one.
Text is therefore parsed inside an envelope object whose sentinel field is only reached if nothing
follows the value. Text such as `1,"x":2` could be read as extra envelope keys, so it must also
parse inside an array: only a single value passes both checks. As in Python's `json`, an unquoted
NaN is accepted and duplicate keys resolve to the last value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column, evaluate_once
from tickloom.functions.numbers import DECIMAL_PATTERN, parse_decimal

_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "error"}
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_UNESCAPED_QUOTE_PATTERN = r'"(?<!\\")'
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# A decimal that is also a valid JSON number and parses to the same value quoted or unquoted.
_PLAIN_NUMBER_PATTERN = (
    r"(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]{1,40}+)?+(?:[eE][+-]?+[0-9]{1,2}+)?+"
)


def is_json(text: ColumnOrName) -> Column:
    """Return true if the text is a single JSON value of any type; false otherwise, including null."""
    return _parses_in_envelope(text) & (
        ~as_column(text).contains('"') | _parses_in_array(text)
    )


def is_json_array(text: ColumnOrName) -> Column:
    """Check whether the text is an array. Assumes valid JSON."""
    return as_column(text).rlike(rf"\A{_WHITESPACE_PATTERN}\[")


def is_empty_array(text: ColumnOrName) -> Column:
    """Check whether the text is an empty array. Assumes valid JSON."""
    return as_column(text).rlike(rf"\A{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}\]")


def with_json_object(
    df: DataFrame, text: ColumnOrName, fields: str, name: str
) -> DataFrame:
    """Parse the top-level `fields` into struct column `name`, null unless the text is one object.

    Keys are case-sensitive and unlisted keys are ignored. A `string` field accepts any value as
    text, so quoted and unquoted numbers parse the same; use `variant` when the JSON type matters.
    """
    schema = f"value struct<{fields}>, closed boolean, error string"
    parsed = F.col(name)
    is_single_value = ~as_column(text).rlike(
        rf"\}}{_WHITESPACE_PATTERN},"
    ) | _parses_in_array(text)
    is_object = parsed["closed"] & parsed["error"].isNull() & is_single_value
    return evaluate_once(
        df, **{name: F.from_json(_wrap_in_envelope(text), schema, _JSON_OPTIONS)}
    ).withColumn(name, F.when(is_object, parsed["value"]))


def string_value(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def array_elements(text: ColumnOrName) -> Column:
    """Parse a JSON array into an array of variants, allowing mixed element types."""
    # Variants reject objects with duplicate keys; parsing per element nulls only the offending one.
    per_element = F.transform(
        F.from_json(text, "array<string>", _JSON_OPTIONS), F.try_parse_json
    )
    return F.coalesce(F.from_json(text, "array<variant>", _JSON_OPTIONS), per_element)


def number_rows(text: ColumnOrName) -> Column:
    """Parse a JSON array of arrays of quoted or unquoted numbers as doubles.

    Non-array elements become null; non-numeric cells become null or non-finite. Text that
    `bare_number_rows` cannot parse falls back to per-cell conversion, about five times slower.
    """
    fast_path = bare_number_rows(text)
    uniform_rows = F.from_json(text, "array<array<string>>", _JSON_OPTIONS)
    mixed_rows = F.transform(
        array_elements(text), lambda e: F.try_variant_get(e, "$", "array<string>")
    )
    string_rows = F.coalesce(uniform_rows, mixed_rows)
    return F.coalesce(
        fast_path,
        F.transform(string_rows, lambda cells: F.transform(cells, parse_decimal)),
    )


def bare_number_rows(text: ColumnOrName) -> Column:
    """Parse valid JSON as `number_rows` does in a single pass, or return null if not possible.

    Plain numbers are unquoted first, and other strings and flat objects are replaced with null, so
    one such cell does not force the slow path. Strings such as " +1." are left to `parse_decimal`.
    """
    text = as_column(text)
    unquoted = F.regexp_replace(
        text, f'{_UNESCAPED_QUOTE_PATTERN}({_PLAIN_NUMBER_PATTERN})"', "$1"
    )
    may_have_quoted_number = unquoted.rlike(
        rf'{_UNESCAPED_QUOTE_PATTERN}{DECIMAL_PATTERN}"|\\u'
    )
    sanitized = F.regexp_replace(
        F.regexp_replace(unquoted, _STRING_PATTERN, "null"), r"\{[^{}]*+\}", "null"
    )
    numeric_json = F.when(~text.contains('"'), text).when(
        ~may_have_quoted_number, sanitized
    )
    return F.from_json(numeric_json, "array<array<double>>", _JSON_OPTIONS)


def _parses_in_envelope(text: ColumnOrName) -> Column:
    return F.from_json(_wrap_in_envelope(text), "closed boolean", _JSON_OPTIONS)[
        "closed"
    ].isNotNull()


def _parses_in_array(text: ColumnOrName) -> Column:
    return _parses_in_envelope(F.concat(F.lit("["), text, F.lit("]")))


def _wrap_in_envelope(text: ColumnOrName) -> Column:
    return F.concat(F.lit('{"value":'), text, F.lit(',"closed":true}'))
