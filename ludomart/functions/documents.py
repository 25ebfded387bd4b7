"""Strict JSON parsing.

A member of an unexpected type is treated as missing, except that numbers can be read as strings.
`from_json` alone cannot do this: true and "true" are indistinguishable when read as strings, and
one mismatched element nulls an entire array. To preserve types, every string is first prefixed
with a marker. The resulting "marked document" can be parsed level by level, with the first
character of each value identifying its type. Numbers that could lose precision as doubles are
also marked, by encoding them as strings prefixed with `#`.

Spark's variant type also preserves types, but it decodes strings with the JVM's default charset,
which corrupts names on executors without a UTF-8 locale.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    contains,
    from_json,
    get,
    lit,
    ltrim,
    map_entries,
    regexp_replace,
    replace,
    size,
    sort_array,
    startswith,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Inserted after every quote. After a closing quote, it is just insignificant whitespace.
_STRING_MARKER = " "
_NUMBER_MARKER = "#"
# Skips strings and short integers, then captures the next number unless it is in key position.
_LONG_NUMBER_PATTERN = (
    r'\G((?:"[^"]*"|[^"0-9-]+|-?+[0-9]{1,18}+(?![0-9.eE]))*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?!\s*+:)"
)
_TYPE_MISMATCH = "misfit"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if it is referenced repeatedly."""
    return get(transform(array(value), func), 0)


def _normalize_escaped_quotes(text: Column) -> Column:
    """Rewrite escaped backslashes and quotes as Unicode escapes so every quote delimits a string."""
    text = replace(text, lit(r"\\"), lit(r"\u005c"))
    return replace(text, lit(r"\""), lit(r"\u0022"))


def _mark_numbers(text: Column) -> Column:
    marked = regexp_replace(text, _LONG_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')
    return when(text.rlike("[0-9](?:[.eE][0-9+-]|[0-9]{18})"), marked).otherwise(text)


def mark_json(text: Column) -> Column:
    """Convert JSON text to a marked document. The input is assumed to be well-formed."""
    text = ltrim(text, lit(" \t\r\n"))
    text = replace(_normalize_escaped_quotes(text), lit('"'), lit(f'"{_STRING_MARKER}'))
    return _bind_once(text, _mark_numbers)


def unmark_json(document: Column) -> Column:
    """Convert a marked object or array back to plain JSON text."""
    text = _normalize_escaped_quotes(document)
    number_prefix = f'"{_NUMBER_MARKER}'
    numbers_restored = regexp_replace(text, f'{number_prefix}([^"]*)"', "$1")
    text = when(document.contains(number_prefix), numbers_restored).otherwise(text)
    return replace(text, lit(f'"{_STRING_MARKER}'), lit('"'))


def is_object(document: Column) -> Column:
    """Return whether a marked document is a JSON object. Never returns null."""
    return coalesce(startswith(document, lit("{")), lit(False))


def parse_values(text: Column) -> Column:
    """Parse comma-separated JSON values into an array of marked documents, or null if malformed.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array ending in an unmarked sentinel string, which the input cannot forge.
    """

    def strip_sentinel(values: Column) -> Column:
        has_sentinel = try_element_at(values, lit(-1)) == "end"
        return when(has_sentinel, F.slice(values, 1, size(values) - 1))

    with_sentinel = concat(lit("["), mark_json(text), lit(',"end"]'))
    return _bind_once(
        from_json(with_sentinel, "array<string>", _STRICT_JSON_OPTIONS), strip_sentinel
    )


def parse_object(text: Column) -> Column:
    """Return a marked document if the text is exactly one well-formed JSON object, otherwise null."""

    def get_single_object(values: Column) -> Column:
        return when((size(values) == 1) & is_object(get(values, 0)), get(values, 0))

    return _bind_once(parse_values(text), get_single_object)


def members(document: Column) -> Column:
    """Return the `key` and marked `value` of each object member, preserving order and duplicates."""

    def unmark_key(entry: Column) -> Column:
        return struct(
            substr(entry.key, lit(2)).alias("key"), entry.value.alias("value")
        )

    return transform(map_entries(from_json(document, "map<string,string>")), unmark_key)


def distinct_members(document: Column) -> Column:
    """Return `members` sorted and deduplicated by key, keeping the last occurrence."""

    def add_position(entry: Column, position: Column) -> Column:
        return struct(
            entry.key.alias("key"), position.alias("place"), entry.alias("entry")
        )

    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda x, i: ~x.key.eqNullSafe(get(sorted_entries, i + 1).key),
        )

    return _bind_once(
        sort_array(transform(members(document), add_position)), keep_last_per_key
    ).entry


def array_elements(document: Column) -> Column:
    """Return the marked elements of a JSON array, or null if the document is not an array."""
    return when(startswith(document, lit("[")), from_json(document, "array<string>"))


def _is_number(document: Column) -> Column:
    return contains(lit(f"{_NUMBER_MARKER}-0123456789"), substring(document, 1, 1))


def json_type(document: Column) -> Column:
    """Return the JSON type of a marked document: object, array, string, number, boolean or null."""
    type_expr = when(document.isNull(), "null").when(_is_number(document), "number")
    for prefix, type_name in (
        ("{", "object"),
        ("[", "array"),
        (_STRING_MARKER, "string"),
    ):
        type_expr = type_expr.when(startswith(document, lit(prefix)), type_name)
    return type_expr.otherwise("boolean")


def _raw_schema(data_type: DataType) -> str:
    """Return a DDL schema with the same nesting, but with marked field names and string leaves."""
    match data_type:
        case StructType():
            fields = (
                f"`{_STRING_MARKER}{f.name}`:{_raw_schema(f.dataType)}"
                for f in data_type
            )
            return f"struct<{','.join(fields)}>"
        case ArrayType():
            return f"array<{_raw_schema(data_type.elementType)}>"
    return "string"


def _parse_raw_by_level(document: Column, data_type: DataType) -> Column:
    match data_type:
        case StructType():
            field_types = {
                _STRING_MARKER + field.name: field.dataType for field in data_type
            }

            def parse_nested(parent: Column) -> Column:
                return struct(
                    *(
                        _parse_raw_by_level(parent[k], t).alias(k)
                        for k, t in field_types.items()
                    )
                )

            top_level = from_json(
                document, ", ".join(f"`{key}` string" for key in field_types)
            )
            is_flat = all(
                _raw_schema(field_type) == "string"
                for field_type in field_types.values()
            )
            return when(
                is_object(document),
                top_level if is_flat else _bind_once(top_level, parse_nested),
            )
        case ArrayType(elementType=item_type):
            return transform(
                array_elements(document),
                lambda item: _parse_raw_by_level(item, item_type),
            )
    return document


def _parse_raw(document: Column, data_type: DataType) -> Column:
    """Parse a document into its `_raw_schema`, in a single pass if the structure matches.

    Falls back to level-by-level parsing when nested objects or arrays do not match the schema.
    """
    schema = _raw_schema(data_type)
    by_level = _parse_raw_by_level(document, data_type)
    if not isinstance(data_type, StructType) or schema.count("<") == 1:
        return by_level

    def fall_back_on_mismatch(parsed: Column) -> Column:
        return when(
            parsed[_TYPE_MISMATCH].isNull(), parsed.dropFields(_TYPE_MISMATCH)
        ).otherwise(by_level)

    options = {"columnNameOfCorruptRecord": _TYPE_MISMATCH}
    single_pass = from_json(
        document, f"{schema[:-1]},{_TYPE_MISMATCH}:string>", options
    )
    return when(is_object(document), _bind_once(single_pass, fall_back_on_mismatch))


def _cast_raw(raw: Column, data_type: DataType) -> Column:
    match data_type:
        case StructType():
            fields = (
                _cast_raw(raw[_STRING_MARKER + f.name], f.dataType).alias(f.name)
                for f in data_type
            )
            return when(raw.isNotNull(), struct(*fields))
        case ArrayType():
            return transform(raw, lambda item: _cast_raw(item, data_type.elementType))
        case StringType():
            is_marked = substring(raw, 1, 1).isin(_STRING_MARKER, _NUMBER_MARKER)
            return when(is_marked, substr(raw, lit(2))).when(_is_number(raw), raw)
        case IntegerType() | LongType() | DoubleType():
            number = ltrim(raw, lit(_NUMBER_MARKER)).try_cast(data_type.simpleString())
            return when(_is_number(raw), number)
        case BooleanType():
            return when(raw == "true", True).when(raw == "false", False)
    raise TypeError(f"JSON cannot be read as {data_type.simpleString()}")


def parse_as_type(document: Column, data_type: str) -> Column:
    """Parse a marked document as the given Spark type, nulling only the mismatched members."""
    target_type = DataType.fromDDL(data_type)
    return _bind_once(
        _parse_raw(document, target_type), lambda raw: _cast_raw(raw, target_type)
    )


def get_member(document: Column, path: str, data_type: str) -> Column:
    """Extract the member at a dotted path, such as "response.result", as the given Spark type."""
    field_names = path.split(".")
    for name in reversed(field_names):
        data_type = f"struct<`{name}`:{data_type}>"
    value = parse_as_type(document, data_type)
    for name in field_names:
        value = value[name]
    return value


def get_marked_entry(document: Column, key: Column, *field_names: str) -> Column:
    """Return the given fields of the last object under `key` as a struct of marked documents.

    Needs only a single parse if all of the document's members are objects.
    """

    def get_last_value(entries: Column, lookup_key: Column) -> Column:
        return try_element_at(
            F.filter(entries, lambda x: x.key == lookup_key), lit(-1)
        ).value

    schema = StructType([StructField(name, StringType()) for name in field_names])
    objects = map_entries(from_json(document, f"map<string,{_raw_schema(schema)}>"))
    entry = coalesce(
        get_last_value(objects, concat(lit(_STRING_MARKER), key)),
        _parse_raw(get_last_value(members(document), key), schema),
    )
    return entry.cast(f"struct<{','.join(f'`{name}`:string' for name in field_names)}>")
