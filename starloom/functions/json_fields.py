"""Strict JSON parsing and typed accessors for loosely typed fields.

Loosely typed values are parsed as VARIANT, which preserves their JSON type. This distinguishes the
number 0 from the string "0", or 3 from 3.0, without leaving the JVM.

Spark's parsers stop after the first value and ignore trailing content. To detect it, each line is
wrapped with its own hash as a trailing sentinel, which is parsed only if the line is exactly one
value.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    lit,
    nullif,
    try_variant_get,
    variant_get,
    when,
)

log = logging.getLogger(__name__)

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_JSON_WHITESPACE = r"' \t\r\n'"
_DECIMAL_PATTERN = r"r'\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z'"
_STRING_ARRAY_TYPES = "('ARRAY<STRING>', 'ARRAY<VOID>')"
_NESTED_STRING_ARRAY_TYPES = (
    "('ARRAY<ARRAY<STRING>>', 'ARRAY<ARRAY<VOID>>', 'ARRAY<VOID>')"
)
# String representations of false, zero and empty containers.
_FALSY_LITERALS = "('false', '0', '0.0', '-0.0', '[]', '{}')"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make the JSON parser keep the last value of a duplicate key instead of rejecting the line.

    Sessions built by this package already enable the setting. Other sessions are modified, with a
    warning, because Spark reads the setting only at execution time.
    """
    if spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF) != "true":
        log.warning("Turning on %s for this session", ALLOW_DUPLICATE_KEYS_CONF)
        spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")


def parse_wrapped_value(line: str) -> Column:
    """Parse a line holding any JSON value. Pass the result to :func:`unwrap_value`."""
    return expr(f"try_parse_json(concat('[', {line}, ',', {_seal(line)}, ']'))")


def unwrap_value(parsed: Column, line: str) -> Column:
    """Return the value as a VARIANT, or null unless the line is exactly one strict JSON value."""
    is_valid = try_variant_get(parsed, "$[1]", "string") == expr(_seal(line))
    return when(is_valid, variant_get(parsed, "$[0]", "variant"))


def parse_wrapped_object(line: str, field_types: Mapping[str, str]) -> Column:
    """Parse only the given fields of a JSON object. Pass the result to :func:`unwrap_object`.

    Each type must be variant or string, both of which accept any value. In a string field,
    non-string values are serialised as compact JSON.
    """
    fields_ddl = "".join(f"`{name}` {dtype}, " for name, dtype in field_types.items())
    trimmed = f"if(endswith({line}, '}}'), {line}, trim(TRAILING {_JSON_WHITESPACE} FROM {line}))"
    # Append the sentinel as the last field. An object without quotes is empty and needs no comma.
    wrapped = expr(
        f"""
        CASE WHEN endswith({trimmed}, '}}') THEN concat(
            string(left(binary({trimmed}), octet_length({trimmed}) - 1)),
            if(contains({line}, '"'), ',', ''), '"_seal":"', {_seal(line)}, '"}}') END"""
    )
    return from_json(
        wrapped, f"{fields_ddl}_seal string, broken string", _STRICT_JSON_OPTIONS
    )


def unwrap_object(parsed: str, line: str) -> Column:
    """Return the fields as a struct, or null unless the line is exactly one strict JSON object."""
    is_valid = expr(f"{parsed}.broken IS NULL AND {parsed}._seal = {_seal(line)}")
    return when(is_valid, col(parsed))


def _seal(line: str) -> str:
    return f"string(xxhash64({line}))"


def json_type(value: str, name: str, line: str) -> Column:
    """Return a field's JSON type, distinguishing integers from floats by their literal form."""
    return expr(f"""
        CASE left(schema_of_variant({value}), 3)
            WHEN 'STR' THEN 'string' WHEN 'VOI' THEN 'null' WHEN 'BIG' THEN 'integer'
            WHEN 'OBJ' THEN 'object' WHEN 'ARR' THEN 'array' WHEN 'BOO' THEN 'boolean'
            ELSE CASE WHEN abs(try_cast({value} AS double)) >= {2.0**63}
                       AND from_json({line}, 'map<string, string>')[{name}] RLIKE '^-?[0-9]+$'
                      THEN 'integer' ELSE 'float' END
        END""")


class JsonField:
    """Typed accessor for one VARIANT field of the ``fields`` struct from :func:`unwrap_object`.

    The ``as_`` methods return null for values they cannot convert. The ``is_`` methods check that
    the value has an accepted type; they return true for a JSON null and null for a missing field.
    """

    def __init__(self, name: str, fields: str = "fields", line: str = "line_text"):
        self._name = name
        self._line = line
        self._value = f"{fields}.`{name}`"
        self._type = f"schema_of_variant({self._value})"
        self._text = f"try_cast({self._value} AS string)"
        self._list = f"try_cast({self._value} AS array<string>)"

    def as_number(self) -> Column:
        """Cast a number, true or a decimal string to double. Numeric 0 is missing; "0" is zero."""
        return expr(
            f"""
            CASE WHEN {self._type} <> 'STRING' THEN nullif(try_cast({self._value} AS double), 0D)
                 WHEN {self._text} RLIKE {_DECIMAL_PATTERN} THEN double({self._text}) END"""
        )

    def as_integer(self) -> Column:
        """Return the value only if it is a 64-bit integer literal, so "3" and 3.0 yield null."""
        return expr(f"CASE WHEN {self._type} = 'BIGINT' THEN bigint({self._value}) END")

    def as_labels(self) -> Column:
        """Join an array's non-null elements with ", ", or return a string as is; null if empty."""
        # Reparse mixed-type arrays from the raw line: VARIANT sorts keys and normalises 3.0 to 3.
        raw_array = (
            f"from_json({self._line}, '`{self._name}` array<string>').`{self._name}`"
        )
        joined = expr(
            f"""
            CASE WHEN {self._type} IN {_STRING_ARRAY_TYPES} THEN array_join({self._list}, ', ')
                 WHEN {self._type} = 'STRING' THEN {self._text}
                 WHEN {self._type} LIKE 'ARRAY%' THEN array_join({raw_array}, ', ') END"""
        )
        return nullif(joined, lit(""))

    def as_string_lists(self) -> Column:
        return expr(f"""
            CASE WHEN {self._type} IN {_NESTED_STRING_ARRAY_TYPES}
                 THEN try_cast({self._value} AS array<array<string>>) END""")

    def as_flag(self, member: str | None = None) -> Column:
        """Check whether the value, or its ``member``, is truthy: not null, false, zero or empty."""
        value = f"variant_get({self._value}, '$.{member}')" if member else self._value
        return expr(f"""
            CASE WHEN try_cast({value} AS string) IN {_FALSY_LITERALS}
                 THEN schema_of_variant({value}) = 'STRING'
                 ELSE coalesce(try_cast({value} AS string) <> '', false) END""")

    def is_number(self) -> Column:
        return expr(f"""
            CASE WHEN {self._type} = 'STRING'
                 THEN {self._text} = '' OR {self._text} RLIKE {_DECIMAL_PATTERN}
                 ELSE try_cast({self._value} AS double) IS NOT NULL
                      OR {self._type} = 'VOID' OR {self._text} IN ('[]', '{{}}') END""")

    def is_integer(self) -> Column:
        return expr(f"{self._type} IN ('BIGINT', 'VOID')")

    def is_labels(self) -> Column:
        has_no_nulls = (
            f"array_join({self._list}, '') = array_join({self._list}, '', 'null')"
        )
        return expr(f"""
            CASE WHEN {self._type} IN {_STRING_ARRAY_TYPES} THEN {has_no_nulls}
                 ELSE {self._type} IN ('STRING', 'VOID') END""")

    def is_string_lists(self) -> Column:
        return expr(
            f"{self._type} IN {_NESTED_STRING_ARRAY_TYPES} OR {self._type} = 'VOID'"
        )
