"""SQL expressions for a decoded cast or crew list of type ``array<map<string,string>>``."""

from reelhouse.functions.json import has_key, to_integer
from reelhouse.functions.text import truncate, composite_key
from reelhouse.schemas import CreditField, CreditType


def _raw_value_expr(field: CreditField) -> str:
    return f"member['{field.key}']"


def _is_invalid(field: CreditField) -> str:
    if field.is_text:
        return f"({_raw_value_expr(field)} IS NULL AND {has_key('member', field.key)})"
    return f"({to_integer(_raw_value_expr(field))} IS NULL AND {_raw_value_expr(field)} IS NOT NULL)"


def _storage_expr(field: CreditField) -> str:
    if field.is_text:
        return truncate(_raw_value_expr(field), field.limit)
    if field.default is None:
        return to_integer(_raw_value_expr(field))
    default = f"IF({has_key('member', field.key)}, NULL, {field.default})"
    return f"coalesce({to_integer(_raw_value_expr(field))}, {default})"


def _comparison_expr(field: CreditField) -> str:
    if field.is_text:
        return _raw_value_expr(field)
    return f"coalesce(string({to_integer(_raw_value_expr(field))}), {_raw_value_expr(field)})"


def flag_invalid_members(members: str, credit_type: CreditType) -> str:
    """Flag members that are not objects, or have an explicit null text or a non-integer number."""
    checks = " OR ".join(_is_invalid(field) for field in credit_type.fields)
    return f"transform({members}, member -> member IS NULL OR {checks})"


def has_invalid_member(members: str, credit_type: CreditType) -> str:
    """Check whether any member is invalid, in which case the movie's entire list is rejected."""
    return f"coalesce(array_contains({flag_invalid_members(members, credit_type)}, true), false)"


def to_structs(members: str, credit_type: CreditType) -> str:
    """Convert members to typed structs, applying defaults for missing keys and truncating text."""
    fields = ", ".join(
        f"{_storage_expr(field)} AS {field.column}" for field in credit_type.fields
    )
    return f"transform({members}, member -> struct({fields}))"


def identity_keys(members: str, credit_type: CreditType) -> str:
    """Return the credit set: the members' distinct identity keys, with no truncation or defaults."""
    key = composite_key(_comparison_expr(field) for field in credit_type.identity)
    return f"coalesce(array_distinct(transform({members}, member -> {key})), array())"


def identity_records(members: str, credit_type: CreditType) -> str:
    """Return the credit set as JSON records, for when entries are displayed as well as compared."""
    fields = ", ".join(
        f"{_comparison_expr(field)} AS {field.column}" for field in credit_type.identity
    )
    records = f"transform({members}, member -> to_json(struct({fields})))"
    return f"coalesce(array_distinct({records}), array())"


def identity_digest(members: str, credit_type: CreditType) -> str:
    """Return the credit set's SHA-256, or null if empty, so comparisons shuffle only 32 bytes."""
    identity = (
        f"array({', '.join(_comparison_expr(field) for field in credit_type.identity)})"
    )
    sorted_identities = f"sort_array(transform({members}, member -> {identity}))"
    # Removing adjacent duplicates is linear, whereas array_distinct on nested arrays is quadratic.
    deduplicated = "filter(ordered, (entry, no) -> no = 0 OR entry <> ordered[no - 1])"
    canonical_json = (
        f"to_json(transform(array({sorted_identities}), ordered -> {deduplicated}))"
    )
    return f"IF(array_size({members}) > 0, unhex(sha2({canonical_json}, 256)), NULL)"
