"""Strict parsing of JSON string columns that never raises on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    map_values,
    schema_of_variant,
    sort_array,
    struct,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from tickframe.functions.once import evaluate_once


def parse_strict_json(
    text: Column, data_type: str, single_quotes: bool = False
) -> Column:
    """Parse text as exactly one well-formed JSON value of the given type, returning null otherwise.

    ``from_json`` alone ignores content after the first value and returns partial results for malformed input. To
    detect both, the text is wrapped in an envelope that must parse without errors and contain exactly its two keys.
    The keys include a hash of the text, so the input cannot close the envelope and inject them itself.
    """

    def parse_with_envelope(text: Column, text_hash: Column) -> Column:
        keys = concat(lit("value"), text_hash), concat(lit("end"), text_hash)
        envelope = from_json(
            concat(
                lit('{"body":{"'),
                keys[0],
                lit('":'),
                text,
                lit(',"'),
                keys[1],
                lit('":null}}'),
            ),
            f"body map<string, {data_type}>, damaged string",
            {
                "allowSingleQuotes": str(single_quotes),
                "allowNonNumericNumbers": "false",
                "columnNameOfCorruptRecord": "damaged",
            },
        )

        def extract_value(parsed: Column) -> Column:
            is_valid = parsed.damaged.isNull() & (map_keys(parsed.body) == array(*keys))
            return when(is_valid, map_values(parsed.body)[0])

        return evaluate_once(envelope, extract_value)

    return evaluate_once(
        text,
        lambda text: evaluate_once(
            xxhash64(text).cast("string"),
            lambda text_hash: parse_with_envelope(text, text_hash),
        ),
    )


def object_names(cell: Column) -> Column:
    """Extract the non-empty ``name`` strings from a JSON array of objects, in order. Single quotes are allowed.

    Elements without such a name are skipped. Returns an empty array if the input is not a JSON array.
    """
    structs = parse_strict_json(
        cell, "array<struct<name: variant>>", single_quotes=True
    )
    variants = parse_strict_json(cell, "array<variant>", single_quotes=True)
    fallback_names = transform(
        variants, lambda item: try_variant_get(item, "$.name", "variant")
    )
    names = coalesce(structs["name"], fallback_names)
    name_strings = transform(
        names,
        lambda name: when(schema_of_variant(name) == "STRING", name.cast("string")),
    )
    return coalesce(
        F.filter(name_strings, lambda text: text != ""), array().cast("array<string>")
    )


def entries_by_key_desc(json_map: Column) -> Column:
    """Convert a parsed JSON object to an array of key-value entries, sorted by key in descending order.

    ``from_json`` preserves duplicate keys; this deduplicates them, keeping the last occurrence.
    """

    def add_position(entry: Column, index: Column) -> Column:
        return struct(
            entry.key.alias("key"), index.alias("place"), entry.value.alias("value")
        )

    def deduplicate_keys(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: ~entry.key.eqNullSafe(
                get(sorted_entries, index - 1).key
            ),
        )

    return evaluate_once(
        sort_array(transform(map_entries(json_map), add_position), asc=False),
        deduplicate_keys,
    )
