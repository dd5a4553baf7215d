"""Strict JSON: a text is one complete value of the declared type, or it is nothing."""

import secrets
from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from cellgauge.functions.values import lookup, present

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_SENTINEL_TOKEN = secrets.token_hex(8)
_STRING_MAP_TYPE = MapType(StringType(), StringType())
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_LITERAL = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# JSON types by the first character of a value; `field_types` starts every string with "s".
_JSON_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def build_object_schema(
    texts: list[str], values: list[str] | None = None
) -> StructType:
    """The schema of an object whose `texts` are read as text and whose `values` keep their JSON type."""
    types = dict.fromkeys(texts, StringType()) | dict.fromkeys(
        values or [], VariantType()
    )
    return StructType([StructField(name, kind) for name, kind in types.items()])


def parse_json_strict(text: Column | str, schema: DataType) -> Column:
    """The parsed value; null if the text is cut, has a tail or is of another type.

    On its own `from_json` keeps the fields before a cut and ignores all after the first value.
    Here the text is parsed as the first of two members of an object. A tail would add a member or end
    the object early, and it cannot imitate the two, because it does not know their name.
    """
    outer = (
        StructType()
        .add("members", MapType(StringType(), schema))
        .add("damaged", StringType())
    )
    wrapped = F.concat(
        F.lit('{"members":{"' + _SENTINEL_TOKEN + '":'),
        text,
        F.lit(',"' + _SENTINEL_TOKEN + '":null}}'),
    )

    def if_complete(parsed: Column) -> Column:
        sealed = F.map_keys(parsed["members"]) == F.lit(
            [_SENTINEL_TOKEN, _SENTINEL_TOKEN]
        )
        return F.when(
            parsed["damaged"].isNull() & sealed, F.map_values(parsed["members"])[0]
        )

    return _evaluate_once(
        F.from_json(wrapped, outer, _STRICT_JSON_OPTIONS), if_complete
    )


def parse_object(text: Column | str, texts: list[str], values: list[str]) -> Column:
    """`parse_complete` for an `object_schema`, in which a value that no variant can hold nulls only itself.

    Such a value, an object with a name twice for one, fails the quick parse. Only then is the text
    parsed again, with a marker on each string to keep the types of the values apart.
    """
    quick = parse_json_strict(text, build_object_schema(texts, values))
    if not values:
        return quick
    plain = parse_json_strict(text, build_object_schema([*texts, *values]))
    marked = _evaluate_once(
        _add_string_markers(text),
        lambda text: parse_json_strict(
            text, build_object_schema([f"s{v}" for v in values])
        ),
    )

    def variant(value: Column) -> Column:
        return F.when(
            value.startswith("s"), _strip_marker(value).cast("variant")
        ).otherwise(F.try_parse_json(value))

    def typed(both: Column) -> Column:
        members = [both["plain"][name].alias(name) for name in texts]
        members += [variant(both["marked"][f"s{name}"]).alias(name) for name in values]
        return F.when(both["plain"].isNotNull(), F.struct(*members))

    return F.coalesce(
        quick,
        _evaluate_once(F.struct(plain.alias("plain"), marked.alias("marked")), typed),
    )


def quote_numeric_field(text: Column, name: str) -> Column:
    """The JSON text with quotes around each number that is the value of `name`, so that it is read as written."""
    return F.regexp_replace(
        text, rf'("\Q{name}\E"\s*+:\s*+)({_NUMBER_LITERAL})', '$1"$2"'
    )


def parse_fields(text: Column | str) -> Column:
    """All members of one complete object as a map of texts, which may hold a name twice; null for anything else."""
    return parse_json_strict(text, _STRING_MAP_TYPE)


def get_last_value(fields: Column, name: Column) -> Column:
    """The value that a map from `parse_fields` gives last for the name; null without one."""
    from_end = F.array_position(F.reverse(F.map_keys(fields)), name).cast("int")
    return F.get(F.map_values(fields), F.array_size(F.map_keys(fields)) - from_end)


def extract_field_types(text: Column | str) -> Column:
    """The `(field_name, json_type)` of each member of one complete object; null for anything else.

    Of a name given twice the last counts. Every string gets a marker before parsing, which keeps
    `"12"` apart from `12` without limiting what nested values may hold.
    """
    members = F.map_entries(_evaluate_once(_add_string_markers(text), parse_fields))

    def describe(member: Column) -> Column:
        kind = F.coalesce(
            lookup(F.left(member["value"], F.lit(1)), _JSON_TYPE_BY_FIRST_CHAR),
            F.lit("number"),
        )
        return F.struct(
            _strip_marker(member["key"]).alias("field_name"),
            F.when(member["value"].isNull(), "null").otherwise(kind).alias("json_type"),
        )

    return F.transform(_evaluate_once(members, _deduplicate_keys), describe)


def extract_string_fields(text: Column | str) -> Column:
    """The `(name, text)` of each member of one complete object that is a string; of a name given twice, the last."""
    members = _evaluate_once(
        F.map_entries(_evaluate_once(_add_string_markers(text), parse_fields)),
        _deduplicate_keys,
    )
    return F.transform(
        F.filter(members, lambda member: member["value"].startswith("s")),
        lambda member: F.struct(
            _strip_marker(member["key"]).alias("name"),
            _strip_marker(member["value"]).alias("text"),
        ),
    )


def _strip_marker(string: Column) -> Column:
    return F.substr(string, F.lit(2))


def _add_string_markers(text: Column | str) -> Column:
    return F.regexp_replace(text, _STRING_LITERAL, '"s$1"')


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`. As the argument of a lambda, the value is computed once however often it is read."""
    return F.transform(F.array(value), use)[0]


def _deduplicate_keys(members: Column) -> Column:
    keys = members["key"]
    count = F.array_size(members)
    last = F.filter(
        members,
        lambda member, at: ~F.array_contains(
            F.slice(keys, at + 2, count), member["key"]
        ),
    )
    return F.when(F.array_size(F.array_distinct(keys)) == count, members).otherwise(
        last
    )


def may_contain_any(text: Column, *words: str) -> Column:
    """False only if no string in the JSON text can hold any of the words. That is far cheaper than to parse."""
    return reduce(or_, map(text.contains, [*words, "\\"]))


def variant_to_double(value: Column) -> Column:
    """A variant as a double if it is a finite JSON number; null for all else, digits in quotes too."""
    kind = F.schema_of_variant(value)
    return F.when(~kind.isin("STRING", "BOOLEAN"), present(value.try_cast("double")))


def variant_to_string(value: Column) -> Column:
    """A variant as text if it is a JSON string; null for all else."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def to_json_object(fields: Mapping[str, Column]) -> Column:
    """The text of an object with these fields, without the null ones and with times in UTC."""
    members = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.to_json(members, {"ignoreNullFields": "true", "timeZone": "UTC"})
