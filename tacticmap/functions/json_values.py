"""Strict parsing of external JSON.

``from_json`` is too permissive for alert data: it coerces numbers to strings and timestamps,
accepts trailing content, and lets one malformed field corrupt others. This module parses a document
once into ``VARIANT`` values and accepts each value only if its type matches the schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    expr,
    from_json,
    get,
    lit,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from tacticmap.schemas import quoted
from tacticmap.session import JSON_SETTINGS, set_defaults

# An ISO 8601 timestamp, with or without separators. Seconds and zone are optional and default to 0
# and UTC. The second pattern is the canonical format, which Spark can cast directly.
_TIMESTAMP_PATTERN = (
    "^([0-9]{4})-?([0-9]{2})-?([0-9]{2})[T ]([0-9]{2}):?([0-9]{2})"
    "(?::?([0-9]{2})(?:[.,]([0-9]+))?)?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
)
_CANONICAL_TIMESTAMP_PATTERN = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z$"
)

_END_SENTINEL = "tacticmap: end of document"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}


def allow_duplicate_keys(df: DataFrame) -> DataFrame:
    """Configure the session to keep the last value of a duplicate JSON key, and return ``df``.

    Spark reads this setting at execution time, so it must remain set.
    """
    set_defaults(df.sparkSession, JSON_SETTINGS)
    return df


def parse_document(text_column: str) -> Column:
    """Parse a text column as a variant; return null unless it is exactly one complete JSON value.

    Spark's parser stops after the first value. To detect trailing content, the text is parsed as
    the first element of an array, with a sentinel as the second.
    """
    wrapped = f"""try_parse_json(concat('[', {text_column}, ',"{_END_SENTINEL}"]'))"""
    is_complete = (
        f"size(bound) = 2 AND try_cast(bound[1] AS string) = '{_END_SENTINEL}'"
    )
    return expr(
        _let_binding_sql(
            f"try_cast({wrapped} AS array<variant>)",
            f"if({is_complete}, bound[0], NULL)",
        )
    )


def parse_with_schema(text_column: str, sql_type: str) -> Column:
    """Parse a text column as ``sql_type``; return null unless it is exactly one such value.

    A variant is limited to 128 MB. With a type such as ``array<variant>``, the limit applies to
    each element rather than to the whole document.
    """
    wrapped = concat(
        lit('{"values": ['), text_column, lit(f', null], "{_END_SENTINEL}": true}}')
    )
    schema = f"values array<{sql_type}>, `{_END_SENTINEL}` boolean, flaw string"

    def extract_if_complete(parsed: Column) -> Column:
        has_one_value = (array_size(parsed["values"]) == 2) & get(
            parsed["values"], 1
        ).isNull()
        return when(
            parsed["flaw"].isNull() & parsed[_END_SENTINEL] & has_one_value,
            parsed["values"][0],
        )

    return transform(
        array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), extract_if_complete
    )[0]


def parse_failure_reason(column: str, mismatch_reason: str) -> Column:
    """Return ``blank``, ``malformed``, or ``mismatch_reason`` for JSON with the wrong schema."""
    is_json = (
        parse_with_schema(column, "string").isNotNull()
        | parse_document(column).isNotNull()
    )
    return (
        when(is_blank(column), "blank")
        .when(is_json, mismatch_reason)
        .otherwise("malformed")
    )


def is_blank(text_column: str) -> Column:
    """Return whether the text column is null, empty or only JSON whitespace."""
    return expr(rf"{text_column} IS NULL OR NOT {text_column} RLIKE '[^ \t\r\n]'")


def json_elements(value: str, path: str = "$") -> Column:
    """Extract the array at ``path`` from a variant; return null if there is no array."""
    return try_variant_get(value, path, "array<variant>")


def json_members(value: str) -> Column:
    """Cast a variant object to a map from key to variant; return null if it is not an object."""
    return expr(f"try_cast({value} AS map<string, variant>)")


def extract_unknown_fields(value: str, schema: StructType) -> Column:
    """Return a variant object's fields not in ``schema``, as an array of ``key``/``value`` structs.

    Recurses into the schema's structs and arrays of structs, producing dotted keys such as
    ``owner.region`` or ``threat_indicators.0.size``.
    """
    return expr(_unknown_fields_sql(value, schema, "''"))


def _unknown_fields_sql(value: str, schema: StructType, prefix: str) -> str:
    known_names = ", ".join(f"'{name}'" for name in schema.names)
    extras = f"filter(map_entries(bound), member -> member.key NOT IN ({known_names}))"
    exprs = [
        f"transform({extras}, m -> struct(concat({prefix}, m.key) AS key, m.value AS value))"
    ]
    for field in schema:
        field_sql = f"bound['{field.name}']"
        field_prefix = f"{prefix}, '{field.name}.'"
        match field.dataType:
            case StructType() as struct:
                exprs.append(_unknown_fields_sql(field_sql, struct, field_prefix))
            case ArrayType(elementType=StructType() as struct):
                index = f"place_{len(field_prefix)}"
                nested_sql = _unknown_fields_sql(
                    "element", struct, f"{field_prefix}, {index}, '.'"
                )
                elements = f"coalesce(try_cast({field_sql} AS array<variant>), array())"
                exprs.append(
                    f"flatten(transform({elements}, (element, {index}) -> {nested_sql}))"
                )
    map_sql = f"try_cast({value} AS map<string, variant>)"
    return _let_binding_sql(map_sql, f"coalesce(concat({', '.join(exprs)}), array())")


def to_string_map(pairs: str) -> Column:
    """Convert ``key``/``value`` structs to a string map, keeping the first value for each key."""
    first_per_key = (
        "filter(bound, (member, n) -> array_position(bound.key, member.key) = n + 1)"
    )
    deduplicated = (
        f"if(size(array_distinct(bound.key)) = size(bound), bound, {first_per_key})"
    )
    entries = (
        f"transform({deduplicated}, member -> struct(member.key, string(member.value)))"
    )
    return expr(_let_binding_sql(pairs, f"map_from_entries({entries})"))


def json_type(value: str) -> Column:
    """Return a variant's JSON type name: string, number, boolean, array, object or ``"null"``."""
    return expr(
        f"""CASE substring_index(coalesce(schema_of_variant({value}), 'VOID'), '<', 1)
            WHEN 'VOID' THEN 'null'
            WHEN 'STRING' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object'
            ELSE 'number'
        END"""
    )


def cast_variant(value: str, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, with null for any value that is missing or wrongly typed."""
    return expr(_cast_variant_sql(value, data_type))


def cast_variant_elements(values: str, data_type: DataType) -> Column:
    """Apply ``cast_variant`` to each element of an array of variants."""
    return expr(
        f"transform({values}, element -> {_cast_variant_sql('element', data_type)})"
    )


def _cast_variant_sql(value: str, data_type: DataType) -> str:
    variant_type = f"schema_of_variant({value})"
    cast_sql = f"try_cast({value} AS {data_type.simpleString()})"
    match data_type:
        case StringType():
            return f"if({variant_type} = 'STRING', {cast_sql}, NULL)"
        case BooleanType():
            return f"if({variant_type} = 'BOOLEAN', {cast_sql}, NULL)"
        case IntegralType():
            return f"if({variant_type} = 'BIGINT', {cast_sql}, NULL)"
        case FractionalType():
            return (
                f"if({variant_type} RLIKE '^(BIGINT|DECIMAL|DOUBLE)', {cast_sql}, NULL)"
            )
        case TimestampType():
            text = f"try_cast({value} AS string)"
            normalized = f"regexp_replace({text}, '{_TIMESTAMP_PATTERN}', '$1-$2-$3T$4:$5:$6.$70')"
            zone = f"coalesce(nullif(regexp_extract({text}, '{_TIMESTAMP_PATTERN}', 8), ''), 'Z')"
            return f"""try_cast(CASE
                WHEN {text} RLIKE '{_CANONICAL_TIMESTAMP_PATTERN}' THEN {text}
                WHEN {text} RLIKE '{_TIMESTAMP_PATTERN}' THEN concat(replace({normalized}, ':.', ':00.'), {zone})
            END AS timestamp)"""
        case ArrayType():
            element_sql = _cast_variant_sql("element", data_type.elementType)
            return f"transform(try_cast({value} AS array<variant>), element -> {element_sql})"
        case StructType():
            names = [quoted(name) for name in data_type.names]
            variant_fields = ", ".join(f"{name}: variant" for name in names)
            field_casts = ", ".join(
                f"{_cast_variant_sql(f'bound.{name}', field.dataType)} AS {name}"
                for name, field in zip(names, data_type)
            )
            struct_sql = f"try_cast({value} AS struct<{variant_fields}>)"
            return _let_binding_sql(
                struct_sql, f"if(bound IS NULL, NULL, struct({field_casts}))"
            )
    return cast_sql


def _let_binding_sql(value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and exposes it to ``body`` as ``bound``."""
    return f"transform(array({value}), bound -> {body})[0]"
