"""SQL expressions for strings. Only U+0020 is trimmed, and lengths are in code points."""

from collections.abc import Iterable


def trim_to_null(text: str) -> str:
    """Trim the text, returning null if the result is empty."""
    return f"nullif(trim({text}), '')"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only spaces."""
    return f"({text} IS NULL OR trim({text}) = '')"


def is_not_blank(text: str) -> str:
    """Check whether the text contains a non-space character."""
    return f"(NOT {is_blank(text)})"


def truncate(text: str, max_length: int) -> str:
    """Truncate the text to ``max_length`` code points; null becomes ''."""
    return f"substring(coalesce({text}, ''), 1, {max_length})"


def composite_key(parts: Iterable[str]) -> str:
    """Concatenate string expressions into a collision-free composite key.

    Prefixing the lengths distinguishes null from '' and lets values safely contain the separator.
    """
    parts = list(parts)
    lengths = [f"string(coalesce(octet_length({part}), -1))" for part in parts]
    return f"concat_ws(':', {', '.join(lengths + parts)})"
