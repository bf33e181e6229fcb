"""Strict parsing of untrusted JSON using Spark's variant type.

``from_json`` with an explicit schema cannot distinguish a missing field from a null one, or ``12`` from ``"12"``,
and a single type mismatch invalidates the record. Variants preserve these distinctions.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get_json_object,
    lit,
    regexp_substr,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_JSON_NUMBER = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
_JSON_INTEGER = r"\A-?[0-9]+\z"
# Matches the string form of a number that a variant could only store as a double.
_ROUNDED_NUMBER = r"(?:E[0-9]+|Infinity)\z"


def parse(spark: SparkSession, text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one valid JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is parsed as the
    first element of an array whose second element must be a checksum of the text.

    JSON allows duplicate keys, with the last value taking precedence. Spark rejects them by default and has no
    per-call option, so this function enables the setting on the session that will evaluate the expression.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    checksum = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(","), checksum, lit("]")))
    return _evaluate_once(
        wrapped, lambda pair: when(text_at(pair, "$[1]") == checksum, at(pair, "$[0]"))
    )


def at(value: Column, path: str) -> Column:
    """Extract the variant at ``path``: SQL null if missing, variant null for an explicit JSON null."""
    return try_variant_get(value, path, "variant")


def is_object(value: Column) -> Column:
    """Check for a JSON object. Only objects can be cast to a struct, and the cast ignores unrequested fields."""
    return try_variant_get(value, "$", "struct<any_field: variant>").isNotNull()


def fields_at(value: Column, path: str = "$") -> Column:
    """Extract a JSON object as a map from field name to variant, or null for any other type."""
    return try_variant_get(value, path, "map<string, variant>")


def items_at(value: Column, path: str) -> Column:
    """Extract a JSON array as an array of variants, or an empty array for any other type."""
    return coalesce(try_variant_get(value, path, "array<variant>"), array())


def text_at(value: Column, path: str = "$") -> Column:
    """Extract any value as a string, so ``7`` and ``"7"`` compare equal. Return null if missing or null."""
    return try_variant_get(value, path, "string")


def identifier_at(value: Column, raw_json: Column, path: str) -> Column:
    """Like :func:`text_at`, but read integers too large for a variant from ``raw_json`` to avoid precision loss."""

    def restore_precision(extracted: Column) -> Column:
        digits = when(
            extracted.rlike(_ROUNDED_NUMBER),
            _extract_match(get_json_object(raw_json, path), _JSON_INTEGER),
        )
        return coalesce(digits, extracted)

    return _evaluate_once(text_at(value, path), restore_precision)


def string_at(value: Column, path: str) -> Column:
    """Extract a JSON string, or null for any other type."""
    return when(schema_of_variant(at(value, path)) == "STRING", text_at(value, path))


def boolean_at(value: Column, path: str = "$") -> Column:
    """Extract a JSON boolean, or null for any other type, including the strings "true" and "false"."""
    return when(
        schema_of_variant(at(value, path)) == "BOOLEAN",
        try_variant_get(value, path, "boolean"),
    )


def number_at(value: Column, path: str = "$") -> Column:
    """Extract a finite JSON number (quoted or unquoted), or null for anything else."""
    number = _extract_match(text_at(value, path), _JSON_NUMBER).try_cast("double")
    return _evaluate_once(
        number, lambda parsed: when(F.abs(parsed) < float("inf"), parsed)
    )


def number_or_flag_at(value: Column, path: str = "$") -> Column:
    """Like :func:`number_at`, but also convert booleans to 1 and 0."""
    return coalesce(number_at(value, path), boolean_at(value, path).cast("double"))


def integer_at(value: Column, path: str) -> Column:
    """Extract a JSON integer (quoted or unquoted), or null for anything else."""
    return _extract_match(text_at(value, path), _JSON_INTEGER).try_cast("int")


def _extract_match(text: Column, pattern: str) -> Column:
    return regexp_substr(text, lit(pattern))


def _evaluate_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return transform(array(value), func)[0]
