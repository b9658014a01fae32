"""JSON parsing that is strict about syntax and lenient about types.

Producers quote numbers, omit fields and send values of the wrong type. Documents are therefore
parsed with every leaf as a string and then cast field by field, so an invalid value nulls one field
instead of dropping the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    size,
    sort_array,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    StructField,
    StructType,
)

from tillflow.functions.columns import (
    ColumnOrName,
    as_column,
    named,
    with_column_evaluated_once,
)
from tillflow.functions.numbers import parse_integer
from tillflow.schemas import ROW_IMAGE, TEXT, struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}

_SENTINEL_FIELD = "_seal"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FLOAT_PATTERN = r"-?(?:0|[1-9][0-9]*)(?=[.eE])(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_NEXT_FLOAT_PATTERN = rf'\G((?:[^":]++|{_STRING_PATTERN}|:(?!\s*{_FLOAT_PATTERN}))*+:\s*)({_FLOAT_PATTERN})'


def to_string_schema(data_type: DataType) -> DataType:
    """Return ``data_type`` with every leaf type replaced by string."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, to_string_schema(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(to_string_schema(data_type.elementType))
    return ROW_IMAGE if isinstance(data_type, MapType) else TEXT


def cast_from_strings(value: Column, data_type: DataType) -> Column:
    """Cast from ``to_string_schema(data_type)`` to ``data_type``; unparsable leaves become null."""
    if data_type == to_string_schema(data_type):
        return value
    if isinstance(data_type, StructType):
        return when(value.isNotNull(), F.struct(*cast_fields(value, data_type)))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: cast_from_strings(element, data_type.elementType)
        )
    return (
        parse_integer(value, data_type)
        if isinstance(data_type, IntegralType)
        else value.try_cast(data_type)
    )


def cast_fields(record: ColumnOrName, schema: StructType) -> list[Column]:
    """Cast a struct or map of strings to one typed column per field of ``schema``."""
    record = as_column(record)
    return [
        cast_from_strings(record[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def parse_json_object(
    text: ColumnOrName, schema: StructType | MapType = ROW_IMAGE
) -> Column:
    """Parse ``text`` as ``to_string_schema(schema)``; null unless it is exactly one JSON object."""
    sentinel = xxhash64(text).cast("string")
    text = (
        _quote_floats(as_column(text))
        if _may_contain_decimals(schema)
        else as_column(text)
    )
    # Spark's parsers ignore anything after the first value. Wrap the text in an array between two
    # sentinels, so trailing content becomes a syntax error or a fourth element. The sentinel is a
    # hash of the text, so the input cannot forge one to close the array early.
    is_struct = isinstance(schema, StructType)
    element_type = (
        struct(to_string_schema(schema), **{_SENTINEL_FIELD: TEXT})
        if is_struct
        else ROW_IMAGE
    )
    envelope_schema = struct(values=ArrayType(element_type), rejected=TEXT)
    prefix = f'{{"values":[{{"{_SENTINEL_FIELD}":"'
    separator = f',{{"{_SENTINEL_FIELD}":"'
    suffix = '"}]}'
    wrapped = concat(
        lit(prefix), sentinel, lit('"},'), text, lit(separator), sentinel, lit(suffix)
    )
    # The fallback parser only runs on documents where ``from_json`` hit a schema mismatch. It is
    # slower, but nulls only the mismatched value instead of the whole enclosing array.
    return coalesce(
        _extract_between_sentinels(
            from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS),
            sentinel,
            is_struct,
        ),
        _extract_between_sentinels(
            try_parse_json(wrapped).try_cast(envelope_schema), sentinel, is_struct
        ),
    )


def expand_json_column(
    df: DataFrame, json_col: str, schema: StructType, trusted: bool = False
) -> DataFrame:
    """Replace ``json_col`` with the typed columns of ``schema``.

    Rows whose value is not a JSON object are dropped. Set ``trusted`` for JSON written by
    ``to_json_object`` with the same schema: it is parsed directly and fails on malformed records.
    """
    other_cols = [name for name in df.columns if name != json_col]
    if trusted:
        decoded = from_json(json_col, schema, {"mode": "FAILFAST"})
        return with_column_evaluated_once(df, json_col, decoded).select(
            f"{json_col}.*", *other_cols
        )
    parsed_df = with_column_evaluated_once(
        df, json_col, parse_json_object(json_col, schema)
    )
    return parsed_df.filter(col(json_col).isNotNull()).select(
        *cast_fields(json_col, schema), *other_cols
    )


def to_json_object(*columns: str) -> Column:
    """Serialize the named columns as one JSON object, omitting null fields."""
    return to_json(F.struct(*map(named, columns)), {"ignoreNullFields": "true"})


def format_map_fields(map_col: ColumnOrName) -> Column:
    """Format a map as ``a=1|b|c=3``, sorted by key, showing only the key for null values."""
    entries = sort_array(map_entries(map_col))
    return array_join(transform(entries, lambda e: concat_ws("=", e.key, e.value)), "|")


def _may_contain_decimals(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_may_contain_decimals(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _may_contain_decimals(data_type.elementType)
    return isinstance(data_type, DecimalType | MapType)


def _quote_floats(text: Column) -> Column:
    """Quote field values such as ``12.50`` to avoid a lossy conversion to double during parsing."""
    quoted = regexp_replace(text, _NEXT_FLOAT_PATTERN, '$1"$2"')
    return when(text.rlike(r":\s*-?[0-9]++[.eE]"), quoted).otherwise(text)


def _extract_between_sentinels(
    parsed: Column, sentinel: Column, is_struct: bool
) -> Column:
    def extract_payload(envelope: Column) -> Column:
        first, value, last = (get(envelope["values"], index) for index in range(3))
        is_valid = (
            (size(envelope["values"]) == 3)
            & (first[_SENTINEL_FIELD] == sentinel)
            & (last[_SENTINEL_FIELD] == sentinel)
        )
        payload = value.dropFields(_SENTINEL_FIELD) if is_struct else value
        return when(is_valid & envelope.rejected.isNull(), payload)

    # Wrap the envelope in an array so it is parsed once, however often it is referenced.
    return get(transform(array(parsed), extract_payload), 0)
