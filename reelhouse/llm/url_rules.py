"""Allow or block URLs using pattern rules.

Evaluating every rule against every URL does not scale to real blocklists. Instead, each rule is
indexed by one token that all its matches must contain, choosing the one that is rarest in the input
URLs. Joining on a URL's tokens yields a few candidate rules, and only their regexes are evaluated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    concat,
    explode,
    lit,
    nullif,
    nvl,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    translate,
    xxhash64,
)

from reelhouse.functions import named
from reelhouse.llm.frames import wrap_rows, join_lookup, checkpoint, unwrap_rows

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Skip tokens next to a wildcard or at the end of a rule: they may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"
# Added to every URL, and used as the index key for rules that have no whole token.
_CATCH_ALL_TOKEN = ""
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Assign each page the verdict of the longest rule matching its URL, or ``default`` if none.

    ``rules`` has a ``rule`` such as ``example.org/es/`` and a ``verdict`` of allow or block. A rule
    matches its host and all subdomains when the URL path starts with the rule's path. ``*`` matches
    any text within the host or within the path. Ties on length go to a blocking rule, then to the
    last rule in code point order. Rules with a null field are ignored.

    ``pages`` needs ``page_id`` and ``url``. Returns all input rows and columns plus ``host``,
    ``path``, ``rule`` and ``verdict``, which overwrite input columns of the same name. The host
    runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path runs from there to the next ``?`` or ``#``.

    A URL that is null, empty or missing ``://`` has an empty host and path. URLs are never
    truncated. Ids may be null or duplicated, and duplicate rows are preserved. Empty input returns
    no rows.
    """
    url = nvl(col("url"), lit(""))
    parsed_pages = wrap_rows(
        pages,
        page=xxhash64("page_id"),
        host=_to_ascii_lowercase(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
        path=regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    ).withColumn("address", concat("host", "path"))
    tokens = parsed_pages.select(
        "page", "address", _explode_tokens(col("address"), _TOKEN_PATTERN)
    )
    best_matches = (
        join_lookup(tokens, build_rule_index(rules, tokens), "token")
        .filter("regexp_like(address, regex)")
        .groupBy("page", "address")
        .agg(*named(best="max(struct(length(rule), verdict = 'block', rule, verdict))"))
    )
    return unwrap_rows(
        parsed_pages.join(best_matches, ["page", "address"], "left"),
        host=col("host"),
        path=col("path"),
        rule=col("best.rule"),
        verdict=nvl(col("best.verdict"), lit(default)),
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and its ``token`` that occurs in the fewest URLs."""
    host = _to_ascii_lowercase(substring_index("rule", "/", 1))
    path = regexp_extract("rule", "(?s)/.*", 0)
    regex = concat(
        lit(r"(?s)^(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        lit("(?![^/])"),
        _wildcard_to_regex(path, ".*"),
    )
    token = _explode_tokens(
        concat(host, nvl(nullif(path, lit("")), lit("/"))), _WHOLE_TOKEN_PATTERN
    )
    rule_tokens = checkpoint(
        rules.select("rule", "verdict", regex.alias("regex"), token).dropna()
    )
    matched_tokens = join_lookup(
        url_tokens, rule_tokens.select("token").distinct(), "token", "left_semi"
    )
    return (
        rule_tokens.join(
            matched_tokens.groupBy("token").agg(*named(urls="count(*)")),
            "token",
            "left",
        )
        .groupBy("rule", "verdict", "regex")
        .agg(*named(token="min_by(token, struct(token = '', nvl(urls, 0), token))"))
    )


def _explode_tokens(text: Column, pattern: str) -> Column:
    tokens = array_distinct(regexp_extract_all(text, lit(pattern), 0))
    return explode(array_append(tokens, _CATCH_ALL_TOKEN)).alias("token")


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard_regex)


def _to_ascii_lowercase(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())
