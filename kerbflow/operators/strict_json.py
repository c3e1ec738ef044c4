"""Strict, typed JSON decoding that stays in the JVM and works on streams.

Spark's parser is lenient in two ways that no option turns off: it ignores trailing content after
the first value, and it accepts any value for a string field. This module therefore has two paths.

* The *fast* path is a plain typed ``from_json``. Its result is used only where neither leniency can
  have affected it, which is nearly always.
* The *strict* path is the fallback. It parses values as variants, which preserve their JSON type,
  and wraps the text as the first element of an array whose second element is a *sentinel* (``seal``
  in the SQL). The sentinel comes second only if the text is exactly one value, and it is random so
  that the input cannot forge it.

The expressions are SQL strings because they are large: as Column objects, each would take thousands
of calls into the JVM to build.
"""

import secrets

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kerbflow.functions.times import iso_time_sql

# Makes a duplicate key in an array element count once, as it does when decoding an object.
ARRAY_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_SENTINEL_KEY = f"_{secrets.token_hex(6)}"
_SENTINEL_OBJECT = f'{{"{_SENTINEL_KEY}":1}}'

_STRICT_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                 'columnNameOfCorruptRecord', '_fault')"""

# Matches strings that the fast path may have coerced from an array, a boolean or a number.
_MAYBE_NON_STRING_PATTERN = r'\A(?:["\[]|(?:true|false|[-+.\deE]+)\z)'

_TIMESTAMP_TYPE = "timestamp_ntz"

# The variant types accepted for each declared type.
_ACCEPTED_VARIANT_TYPES = {
    "string": "'STRING'",
    "bigint": "'BIGINT'",
    "double": "'BIGINT', 'DECIMAL', 'DOUBLE'",
}


def decode_object(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Parse the JSON object in ``json_col`` and add its fields as columns.

    Besides one column per field, the result has ``is_object``, true if the text is exactly one
    strict JSON object, and ``mistyped``, the names of the fields whose values do not match their
    declared type. A field that is absent, null or mistyped is null.
    """
    field_types = _declared_types(schema)
    fast_ddl = ", ".join(
        f"{name} {'string' if dtype == _TIMESTAMP_TYPE else dtype}"
        for name, dtype in field_types.items()
    )
    # There can be no trailing content if the only closing brace is the last byte.
    first_brace_pos = f"octet_length(substring_index({json_col}, '}}', 1)) + 1"
    ends_at_only_brace = f"{first_brace_pos} = octet_length({json_col})"
    fast_sql = f"if({ends_at_only_brace}, {_from_json_sql(json_col, fast_ddl)}, NULL)"
    fast_checks = ["_quick IS NOT NULL", "_quick._fault IS NULL"] + [
        f"(_quick.{name} RLIKE r'{_MAYBE_NON_STRING_PATTERN}') IS NOT TRUE"
        for name, dtype in field_types.items()
        if dtype == "string"
    ]
    fast_values = {
        name: (
            iso_time_sql(f"_quick.{name}")
            if dtype == _TIMESTAMP_TYPE
            else f"_quick.{name}"
        )
        for name, dtype in field_types.items()
    }
    fast_struct = _named_struct_sql(
        {"is_object": "true", "mistyped": "array()", **fast_values}
    )
    struct_sql = f"if({' AND '.join(fast_checks)}, {fast_struct}, {_strict_decode_sql(json_col, field_types)})"
    return _expand_struct_once(
        df.selectExpr("*", f"{fast_sql} AS _quick"), struct_sql
    ).drop("_quick")


def _strict_decode_sql(json_col: str, field_types: dict[str, str]) -> str:
    variant_ddl = ", ".join(f"{name} variant" for name in field_types)
    values = {
        name: _cast_variant_sql(f"object.{name}", dtype)
        for name, dtype in field_types.items()
    }
    mistyped = ", ".join(
        f"if(NOT is_variant_null(object.{name}) AND object.{name} IS NOT NULL"
        f" AND {value} IS NULL, '{name}', NULL)"
        for name, value in values.items()
    )
    status_fields = {
        "is_object": "object IS NOT NULL",
        "mistyped": f"array_compact(array({mistyped}))",
    }
    object_sql = _parse_single_value_sql(
        json_col,
        f"struct<{variant_ddl}, {_SENTINEL_KEY} int>",
        _SENTINEL_OBJECT,
        f"seal.{_SENTINEL_KEY}",
    )
    return _bind_once_sql(
        "object", object_sql, _named_struct_sql({**status_fields, **values})
    )


def decode_array(df: DataFrame, json_col: str) -> DataFrame:
    """Add ``elements``: the elements of the JSON array in ``json_col``, as variants.

    It is null unless the text is exactly one complete, strict JSON array.
    """
    return _expand_struct_once(
        df, _named_struct_sql({"elements": _variant_elements_sql(json_col)})
    )


def pluck_from_array(df: DataFrame, json_col: str, field: str) -> DataFrame:
    """Like :func:`decode_array`, but extract only ``field`` from each element, as a string or null.

    This takes half the time for arrays that contain only objects and nulls.
    """
    array_type = f"array<struct<{field} string, {_SENTINEL_KEY} int>>"
    fast_sql = _parse_single_value_sql(
        json_col, array_type, f"[{_SENTINEL_OBJECT}]", f"get(seal, 0).{_SENTINEL_KEY}"
    )
    extract_field = f"element -> try_variant_get(element, '$.{field}', 'string')"
    fallback_sql = f"transform({_variant_elements_sql(json_col)}, {extract_field})"
    return _expand_struct_once(
        df,
        _named_struct_sql(
            {"elements": f"coalesce({fast_sql}.{field}, {fallback_sql})"}
        ),
    )


def element_fields(element: str, schema: StructType) -> dict[str, str]:
    """Build SQL for each field of a variant object: null if absent or of the wrong JSON type."""
    return {
        name: _cast_variant_sql(f"try_variant_get({element}, '$.{name}')", dtype)
        for name, dtype in _declared_types(schema).items()
    }


def _variant_elements_sql(json_col: str) -> str:
    sentinel_value_sql = f"try_variant_get(get(seal, 0), '$.{_SENTINEL_KEY}', 'int')"
    return _parse_single_value_sql(
        json_col, "array<variant>", f"[{_SENTINEL_OBJECT}]", sentinel_value_sql
    )


def _parse_single_value_sql(
    json_col: str, value_type: str, sentinel_json: str, sentinel_value_sql: str
) -> str:
    """Build SQL that parses ``json_col`` as exactly one value of ``value_type``, or returns null.

    ``sentinel_value_sql`` must extract the 1 from the parsed sentinel, which is bound to ``seal``.
    """
    envelope = f"""concat('{{"{_SENTINEL_KEY}":[', {json_col}, ',{sentinel_json}]}}')"""
    has_sentinel = _bind_once_sql(
        "seal", f"get(envelope.{_SENTINEL_KEY}, 1)", f"{sentinel_value_sql} = 1"
    )
    value_sql = f"if(envelope._fault IS NULL AND {has_sentinel}, get(envelope.{_SENTINEL_KEY}, 0), NULL)"
    return _bind_once_sql(
        "envelope",
        _from_json_sql(envelope, f"{_SENTINEL_KEY} array<{value_type}>"),
        value_sql,
    )


def _cast_variant_sql(variant: str, dtype: str) -> str:
    if dtype == _TIMESTAMP_TYPE:
        return iso_time_sql(f"try_cast({variant} AS string)")
    type_matches = f"substring_index(schema_of_variant({variant}), '(', 1) IN ({_ACCEPTED_VARIANT_TYPES[dtype]})"
    return f"if({type_matches}, try_cast({variant} AS {dtype}), NULL)"


def _declared_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _from_json_sql(json_sql: str, fields_ddl: str) -> str:
    return f"from_json({json_sql}, '{fields_ddl}, _fault string', {_STRICT_OPTIONS})"


def _named_struct_sql(fields: dict[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def _bind_once_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _expand_struct_once(df: DataFrame, struct_sql: str) -> DataFrame:
    """Expand a struct into columns through a single-row generator.

    Predicate pushdown inlines a projected expression into every filter that uses it, which would
    parse the JSON once per condition. The generator acts as an optimization barrier.
    """
    struct_df = df.selectExpr("*", f"{struct_sql} AS _record")
    return struct_df.selectExpr("* EXCEPT (_record)", "inline(array(_record))")
