"""Tests for URL allow/block rules. All hosts and rules are synthetic."""

from fnmatch import fnmatchcase
from random import Random

from reelhouse.llm.url_rules import apply_url_rules, build_rule_index
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_dataframe, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string"
RULE_SCHEMA = "rule string, verdict string"


def test_indexed_matching_agrees_with_brute_force(spark):
    random = Random(0)

    def random_segments(separator: str, max_segments: int, *extra_names: str) -> str:
        names = ["a", "ab", "b", "ad-s", "c+d", "1", "12", *extra_names]
        return separator.join(random.choices(names, k=random.randint(1, max_segments)))

    wildcards = ["*", "a*", "*b", "1*2"]
    rules = {
        f"{random_segments('.', 2, *wildcards)}/{random_segments('/', 3, *wildcards)}": verdict
        for verdict in ["allow", "block"] * 75
    }
    addresses = [
        (random_segments(".", 3), "/" + random_segments("/", 4)) for _ in range(600)
    ]

    def find_best_match(host: str, path: str) -> tuple:
        matches = [(0, False, None, "allow")]
        for rule, verdict in rules.items():
            rule_host, _, rule_path = rule.partition("/")
            if fnmatchcase(f".{host}", f"*.{rule_host}") and fnmatchcase(
                path, f"/{rule_path}*"
            ):
                matches.append((len(rule), verdict == "block", rule, verdict))
        return max(matches)[2:]

    pages = make_dataframe(
        spark,
        PAGE_SCHEMA,
        enumerate(f"http://{host}{path}" for host, path in addresses),
    )
    assert_same_rows(
        apply_url_rules(pages, make_dataframe(spark, RULE_SCHEMA, rules.items()))
        .drop("url")
        .collect(),
        [
            (page_id, *address, *find_best_match(*address))
            for page_id, address in enumerate(addresses)
        ],
    )


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    tokens = make_dataframe(
        spark, "token string", [["test"]] * 9 + [["shop"]] * 2 + [["en"]] * 5
    )
    expected_tokens = {
        "shop.test/en/": "shop",
        "test/en/shop": "en",
        "*shop.test/": "test",
        "*/x": "",
    }
    index = build_rule_index(
        make_dataframe(
            spark, RULE_SCHEMA, [(rule, "block") for rule in expected_tokens]
        ),
        tokens,
    )
    assert dict(index.select("rule", "token").collect()) == expected_tokens


def test_handles_edge_case_rows(spark):
    rules = [("test/", "allow"), ("Shop.test", "allow")]
    rules += [("x.test/a", "allow"), ("x.test/a", "block")]
    long_path = "/a" * 100_000
    cases = [
        (1, None, "", "", None, "block"),
        (2, "", "", "", None, "block"),
        (3, "x.test/a", "", "", None, "block"),
        (4, "http://x.test?u=http://y.test/", "x.test", "", None, "block"),
        (5, "HTTP://É.X.Test/A#/a", "É.x.test", "/A", "test/", "allow"),
        (5, "http://contest/", "contest", "/", None, "block"),
        (6, "http://x.test:80/a", "x.test:80", "/a", None, "block"),
        (7, "://shop.test", "shop.test", "", "Shop.test", "allow"),
        (8, "://shop.tests/\n", "shop.tests", "/\n", None, "block"),
        *[(None, f"http://x.test{long_path}", "x.test", long_path, "x.test/a", "block")]
        * 2,
    ]
    result_df = apply_url_rules(
        with_conflicting_columns(make_dataframe(spark, PAGE_SCHEMA, cases)),
        make_dataframe(
            spark, RULE_SCHEMA, [*rules, rules[0], (None, "allow"), ("contest/", None)]
        ),
        default="block",
    )
    assert_same_rows(
        result_df.select(
            "page_id", "url", "host", "path", "rule", "verdict", "token"
        ).collect(),
        [(*case, "extra") for case in cases],
    )


def test_handles_empty_pages_or_rules(spark):
    pages = make_dataframe(spark, PAGE_SCHEMA, [(1, "a://b/")])
    rules = make_dataframe(spark, RULE_SCHEMA, [("b/", "block")])
    assert (
        apply_url_rules(make_dataframe(spark, PAGE_SCHEMA, []), rules).collect() == []
    )
    assert (
        apply_url_rules(pages, make_dataframe(spark, RULE_SCHEMA, [])).first().verdict
        == "allow"
    )
