"""SQL expressions for parsing loosely typed JSON documents.

Objects are decoded to ``map<string,string>`` rather than to structs, because a map distinguishes
a missing key from an explicit null and the catalog treats the two differently.
"""

from collections.abc import Sequence

_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'misfit')"
)
_NUMBER_PATTERN = "^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$"


def decode_document(text: str, array_fields: Sequence[str]) -> str:
    """Build a generator expression that yields one struct of the given top-level JSON arrays.

    The struct is null unless the entire text is one valid JSON object. An array is null if its key
    is missing or its value is null or not an array. An element is null if it is not an object.

    Spark's parsers stop after the first value, so the text is wrapped in an envelope (``frame``)
    whose last field is only reached if there is no trailing content. ``from_json`` is fast but
    rejects a whole array if one element has the wrong type; only those documents fall back to the
    slower variant parser. Using a generator prevents the optimizer from duplicating the parse in
    each downstream filter.
    """
    envelope = (
        f"""concat('{{"content":[', {text}, '],"bytes":', octet_length({text}), '}}')"""
    )
    fast_path = f"from_json({envelope}, '{_build_frame_schema(array_fields, 'string')}', {_STRICT_OPTIONS})"
    fallback = _decode_via_variant(envelope, array_fields)
    parsed = f"transform(array({fast_path}), frame -> IF(frame.misfit IS NULL, frame, {fallback}))"
    is_complete = (
        f"frame.bytes = octet_length({text}) AND array_size(frame.content) = 1"
    )
    return f"explode(transform({parsed}, frame -> IF({is_complete}, frame.content[0], NULL)))"


def _build_frame_schema(array_fields: Sequence[str], value_type: str) -> str:
    fields = ", ".join(
        f"`{name}`: array<map<string,{value_type}>>" for name in array_fields
    )
    content_type = f"array<struct<{fields or 'unused: string'}>>"
    return f"struct<content: {content_type}, bytes: int, misfit: string>"


def _decode_via_variant(envelope: str, array_fields: Sequence[str]) -> str:
    """Parse the envelope as a variant, formatting decimals as doubles to match ``from_json``."""
    parsed = f"try_variant_get(try_parse_json({envelope}), '$', '{_build_frame_schema(array_fields, 'variant')}')"
    if not array_fields:
        return parsed
    as_string = "IF(schema_of_variant(v) LIKE 'DECIMAL%', string(double(v)), string(v))"
    fields = ", ".join(
        f"transform(doc.`{name}`, obj -> transform_values(obj, (k, v) -> {as_string})) AS `{name}`"
        for name in array_fields
    )
    content = f"transform(raw.content, doc -> IF(doc IS NULL, NULL, struct({fields})))"
    rebuilt = f"struct({content} AS content, raw.bytes AS bytes, raw.misfit AS misfit)"
    return f"transform(array({parsed}), raw -> {rebuilt})[0]"


def has_key(obj: str, key: str) -> str:
    """Check whether the object contains the key, even if its value is null."""
    return f"map_contains_key({obj}, '{key}')"


def to_integer(value: str) -> str:
    """Cast the value to a 64-bit integer, or null if it is not an integer.

    A number with a decimal point or exponent, such as ``7.0`` or ``1e3``, is parsed as a double. It
    is accepted if it is integral and its magnitude is below 2^53, where doubles start to lose
    integer precision.
    """
    as_double = f"try_cast({value} AS double)"
    is_integral = f"{value} RLIKE '{_NUMBER_PATTERN}' AND abs({as_double}) < {2**53} AND {as_double} % 1 = 0"
    return f"coalesce(try_cast({value} AS bigint), IF({is_integral}, try_cast({as_double} AS bigint), NULL))"


def to_number(value: str) -> str:
    """Cast the value to a finite double, or null. Rejects literals Spark accepts, such as NaN."""
    as_double = f"try_cast({value} AS double)"
    is_valid = (
        f"{value} RLIKE '{_NUMBER_PATTERN}' AND abs({as_double}) < double('Infinity')"
    )
    return f"IF({is_valid}, {as_double}, NULL)"


def list_size(array_expr: str) -> str:
    """Return the size of an array, or 0 if it is null."""
    return f"bigint(coalesce(array_size({array_expr}), 0))"
