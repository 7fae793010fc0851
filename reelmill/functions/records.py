"""Column expressions for parsing JSON objects without a known schema."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    size,
    sort_array,
    transform,
    transform_values,
    upper,
    when,
    xxhash64,
)

from reelmill.functions.binding import let

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
STRING_OR_NUMBER_PATTERN = f"{STRING_PATTERN}|(-?[0-9][0-9.eE+-]*+)"
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
NEXT_NUMBER_PATTERN = (
    rf'\G((?:{STRING_PATTERN}|[^"0-9-]++)*+)({NUMBER_PATTERN})(?=\s*+[,\]}}])'
)
# Matches the start of a number that the JSON parser would reformat or reject as too long.
LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE]|-?[0-9]{19})"
# Matches a number, a boolean, or a string that starts like an array or object.
AMBIGUOUS_TYPE_PATTERN = r'"(?:\s*+:\s*+[-0-9tf]|[\[{]|\\u00[57][bB])'


def _parse_object(text: Column, checksum: Column) -> Column:
    """Parse exactly one JSON object into a string map, or return null for any other input.

    ``from_json`` ignores anything after the first value. Wrapping the text in an array, followed by a
    sentinel checksum that the text cannot contain, makes trailing content fail the parse.
    """
    wrapped = concat(lit("["), text, lit(',{"checksum":'), checksum, lit("}]"))
    return let(
        from_json(wrapped, "array<map<string, string>>", STRICT_JSON_OPTIONS),
        lambda parsed: when(get(parsed, 1)["checksum"] == checksum, get(parsed, 0)),
    )


def parse_json_members(body: Column) -> Column:
    """Parse the body into a string map, or return null if it is not exactly one JSON object.

    Numeric literals are preserved at any depth. The parser would convert them to doubles, so they are quoted
    and wrapped in markers derived from the body's checksum, which are removed after parsing.
    """
    checksum = xxhash64(body).cast("string")

    def build_marker(template: str) -> Column:
        return replace(lit(template), lit("#"), checksum)

    def remove_markers(_: Column, text: Column) -> Column:
        return reduce(
            lambda acc, template: replace(acc, build_marker(template)),
            ('"<#<', '>#>"', "<#<", ">#>"),
            text,
        )

    def parse(has_lossy_number: Column) -> Column:
        marked = regexp_replace(
            body, lit(NEXT_NUMBER_PATTERN), build_marker('$1"<#<$2>#>"')
        )
        return let(
            _parse_object(when(has_lossy_number, marked).otherwise(body), checksum),
            lambda members: when(
                has_lossy_number, transform_values(members, remove_markers)
            ).otherwise(members),
        )

    return let(body.rlike(LOSSY_NUMBER_PATTERN), parse)


def parse_record_fields(body: Column) -> Column:
    """Parse the body into a string map with uppercase keys; null if it is not an object or two keys collide.

    Strings are decoded, JSON null becomes null, and all other values keep their JSON representation.
    """

    def uppercase_keys(members: Column) -> Column:
        return let(
            array_distinct(transform(map_keys(members), lambda key: upper(key))),
            lambda upper_keys: when(
                size(upper_keys) == size(members),
                map_from_arrays(upper_keys, map_values(members)),
            ),
        )

    return let(parse_json_members(body), uppercase_keys)


def get_rejection_reason(body: Column) -> Column:
    """Return the reason ``parse_record_fields`` rejects a body, listing any colliding keys; null if it is valid."""

    def find_duplicates(names: Column) -> Column:
        return F.filter(names, lambda name, index: name == get(names, index + 1))

    def build_reason(keys: Column) -> Column:
        duplicates = let(
            sort_array(transform(keys, lambda key: upper(key))), find_duplicates
        )
        colliding = let(
            duplicates,
            lambda names: F.filter(keys, lambda key: array_contains(names, upper(key))),
        )
        return when(keys.isNull(), "not one complete JSON object").when(
            size(colliding) > 0,
            concat(lit("keys equal ignoring case: "), array_join(colliding, ", ")),
        )

    return when(body.isNull(), "no body").otherwise(
        let(map_keys(parse_json_members(body)), build_reason)
    )


def extract_type_hints(body: Column) -> Column:
    """Return one type hint per member of a well-formed object, in order; null if no value's type is ambiguous.

    Stringified values don't distinguish ``7`` from ``"7"``. A type hint is the value with every string
    emptied; for a number, it is the original numeric literal.
    """
    type_hints = from_json(
        regexp_replace(body, STRING_OR_NUMBER_PATTERN, '"$1"'), "map<string, string>"
    )
    return when(body.rlike(AMBIGUOUS_TYPE_PATTERN), map_values(type_hints))


def infer_json_type(text: Column, type_hint: Column) -> Column:
    """Infer a value's JSON type, using its type hint if it has one.

    Returns ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``.
    """
    hint_or_text = coalesce(type_hint, text)
    return (
        when(text.isNull(), "null")
        .when(hint_or_text.startswith("["), "array")
        .when(hint_or_text.startswith("{"), "object")
        .when(type_hint.isin("true", "false"), "boolean")
        .when(type_hint != "", "number")
        .otherwise("string")
    )


def may_contain_word(body: Column, word: str) -> Column:
    """Cheaply prefilter bodies for a word of ASCII letters, literal or escaped, with no false negatives."""
    return body.contains(word) | body.contains("\\u00")
