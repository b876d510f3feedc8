"""Strict JSON object parsing with a single ``from_json`` call.

By default ``from_json`` is too permissive to validate a feed: it coerces numbers to strings and
ignores trailing content after the closing brace. Two preprocessing steps prevent this:

* A space is inserted after every unescaped quote. The parser ignores it between tokens, but every
  key and string now starts with a space, which distinguishes strings from other types.
* The input is wrapped in an array with an end sentinel, so trailing content is a syntax error.

Members are returned as *tokens*: strings keep their leading space, and other values are JSON text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRING_MARKER = " "
_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"}
_INTEGER_PATTERN = r"^-?\d+\z"
_NUMERIC_TEXT_PATTERN = (
    r"(?i)^\s*[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|nan|inf|infinity)\s*\z"
)


def with_json_object(
    rows: DataFrame, name: str, text: Column, keys: Sequence[str] | None = None
) -> DataFrame:
    """Parse ``text`` into tokens in a new column ``name``; null unless a complete JSON object.

    The column is a struct of the given top-level ``keys``, or a map of all keys if none are given.
    """
    marked = F.replace(text, F.lit('"'), F.lit('"' + _STRING_MARKER))
    marked = F.replace(marked, F.lit('\\"' + _STRING_MARKER), F.lit('\\"'))
    wrapped = F.concat(F.lit('{"items":['), marked, F.lit(',{"end":""}]}'))
    item_type = (
        "map<string, string>"
        if keys is None
        else f"struct<{_fields_ddl(keys)}, end: string>"
    )
    parsed = F.from_json(
        wrapped, f"items array<{item_type}>, broken string", _JSON_OPTIONS
    )
    is_complete = f"{name}.broken IS NULL AND get({name}.items, 1)['end'] IS NOT NULL"
    first_item = F.expr(f"IF({is_complete}, {name}.items[0], NULL)")
    return rows.withColumn(name, parsed).withColumn(name, first_item)


def get_member(json_object: Column, key: str) -> Column:
    """Return the token for ``key`` from a token struct; null if missing or JSON null."""
    return json_object[_STRING_MARKER + key]


def members(json_object: Column) -> Column:
    """Convert a token map to an array of ``(key, token)``. Duplicate keys keep their last value."""
    keys = F.map_keys(json_object)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    return F.transform(
        F.filter(F.map_entries(json_object), is_last_occurrence),
        lambda entry: F.struct(
            as_text(entry["key"]).alias("key"), entry["value"].alias("token")
        ),
    )


def as_object(token: Column, keys: Sequence[str]) -> Column:
    """Parse the given ``keys`` of a nested object into a token struct; null for any other value."""
    return F.when(
        token.startswith("{"), F.from_json(token, f"struct<{_fields_ddl(keys)}>")
    )


def as_text(token: Column) -> Column:
    """Return the value of a JSON string; null for any other type."""
    return F.when(token.startswith(_STRING_MARKER), F.substr(token, F.lit(2)))


def as_integer(token: Column) -> Column:
    """Parse a JSON number with no decimal point or exponent; null for any other value."""
    return F.when(token.rlike(_INTEGER_PATTERN), token.try_cast("bigint"))


def as_number(token: Column) -> Column:
    """Parse a JSON number, or an unquoted ``NaN`` or ``Infinity``; null for any other value."""
    return F.when(
        ~token.startswith(_STRING_MARKER), _unquote_non_finite(token).try_cast("double")
    )


def as_numeric(token: Column) -> Column:
    """Parse a JSON number or a numeric string; null for any other value."""
    return F.when(
        _unquote_non_finite(token).rlike(_NUMERIC_TEXT_PATTERN),
        _unquote_non_finite(token).try_cast("double"),
    )


def json_type(token: Column) -> Column:
    """Return the token's JSON type name, with numbers split into ``integer`` and ``float``."""
    return (
        F.when(token.isNull(), "null")
        .when(token.startswith(_STRING_MARKER), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(token.rlike(_INTEGER_PATTERN), "integer")
        .otherwise("float")
    )


def _unquote_non_finite(token: Column) -> Column:
    """Strip the quotes that Spark adds around non-finite numbers."""
    return F.when(token.startswith('"'), F.btrim(token, F.lit('"'))).otherwise(token)


def _fields_ddl(keys: Sequence[str]) -> str:
    return ", ".join(f"`{_STRING_MARKER}{key}`: string" for key in keys)
