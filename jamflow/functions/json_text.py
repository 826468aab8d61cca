"""Strict parsing of strings that must contain exactly one JSON value.

Spark's JSON functions ignore everything after the first value, so they would accept a valid
snapshot followed by a truncated one. To detect this, the text is wrapped in an array with its own
hash appended as a sentinel. The sentinel is the second element only if the text is a single
complete value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    translate,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from jamflow.functions.columns import evaluate_once
from jamflow.schemas import POLYLINE

# By default, the parser fails on strings that reach this many characters.
_DEFAULT_MAX_STRING_LENGTH = 20_000_000
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}

_STRICT_JSON_OPTIONS = UNLIMITED_STRING_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_SENTINEL_KEY = " seal "


def parse_object(text: Column) -> Column:
    """Parse ``text`` as a variant, or return null unless it is exactly one JSON object."""

    def unwrap(pair: Column) -> Column:
        is_valid = try_variant_get(pair, f'$[1]["{_SENTINEL_KEY}"]', "string") == _hash(
            text
        )
        return when(is_valid, try_variant_get(pair, "$[0]", "variant"))

    # try_parse_json is faster, but only from_json allows raising the string length limit.
    is_short = octet_length(text) < _DEFAULT_MAX_STRING_LENGTH
    parsed = when(is_short, try_parse_json(_wrap_with_sentinel(text))).otherwise(
        from_json(_wrap_with_sentinel(text), "variant", _STRICT_JSON_OPTIONS)
    )
    return when(_starts_with_json_object(text), evaluate_once(parsed, unwrap))


def parse_record(text: Column, schema: StructType) -> Column:
    """Parse ``text`` as a struct; null unless it is exactly one JSON object matching ``schema``."""
    element_schema = StructType([*schema, StructField(_SENTINEL_KEY, StringType())])
    # The parser skips some errors and only reports them when the top-level value is an object.
    wrapper = (
        StructType()
        .add(_SENTINEL_KEY, ArrayType(element_schema))
        .add("fault", StringType())
    )
    wrapped = concat(lit(f'{{"{_SENTINEL_KEY}":'), _wrap_with_sentinel(text), lit("}"))
    parsed = from_json(
        wrapped, wrapper, {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"}
    )

    def unwrap(result: Column) -> Column:
        value = get(result[_SENTINEL_KEY], 0)
        sentinel = get(result[_SENTINEL_KEY], 1)[_SENTINEL_KEY]
        is_valid = result["fault"].isNull() & (sentinel == _hash(text))
        return when(
            is_valid, struct([value[name].alias(name) for name in schema.names])
        )

    return when(_starts_with_json_object(text), evaluate_once(parsed, unwrap))


def is_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object, without extracting fields."""
    return parse_record(text, StructType()).isNotNull()


def parse_polyline(text: Column) -> Column:
    """Parse a JSON or single-quoted list of points, returning null if it is malformed."""
    json_array = regexp_replace(translate(text, "'", '"'), r"\b(None|nan)\b", "null")
    json_object = concat(lit('{"points":'), json_array, lit("}"))
    return parse_record(json_object, StructType().add("points", POLYLINE))["points"]


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, array, object or null."""
    sql_type = substring_index(schema_of_variant(value), "<", 1)
    sql_to_json_type = expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'ARRAY', 'array',"
        " 'OBJECT', 'object', 'VOID', 'null')"
    )
    return coalesce(sql_to_json_type[sql_type], lit("number"))


def _hash(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _wrap_with_sentinel(text: Column) -> Column:
    return concat(
        lit("["), text, lit(f',{{"{_SENTINEL_KEY}":"'), _hash(text), lit('"}]')
    )


def _starts_with_json_object(text: Column) -> Column:
    return text.startswith("{") | text.rlike(r"\A\s*\{")
