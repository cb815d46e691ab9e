"""Tests for URL filtering with site and pattern rules."""

import random
import re

from steerline.llm import jobs, plain_sql
from steerline.llm.url_filter import (
    filter_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from tests.llm.corpus import (
    assert_keeps_clashing_columns,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support import assert_rows, get_physical_plan, table

PAGES_SCHEMA = "page_id bigint, url string"


def compile_rules(spark, site_rules, pattern_rules):
    site_rules = compile_site_rules(
        table(spark, "action string, host string, path string", site_rules)
    )
    return site_rules.unionByName(
        compile_pattern_rules(
            table(spark, "action string, pattern string", pattern_rules)
        )
    )


def fits(pattern: str, address: str) -> bool:
    prefix = (
        r"(?:[^/?]*\.)?"
        if pattern.startswith("||")
        else "" if pattern.startswith("|") else ".*"
    )
    wildcard_regexes = {"*": ".*", "^": r"(?:[^a-z0-9]|\A|\Z)"}
    body = "".join(
        wildcard_regexes.get(char, re.escape(char)) for char in pattern.strip("|")
    )
    return bool(
        re.fullmatch(
            prefix + body + ("" if pattern.endswith("|") else ".*"),
            address,
            re.I | re.S | re.A,
        )
    )


def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = random.Random(0)
    tokens = ["ad", "ads", "shop", "a", "x1", "En", "é"]

    def join_random_tokens(separators: str, max_tokens: int) -> str:
        return "".join(
            rng.choice(tokens) + rng.choice(separators)
            for _ in range(rng.randint(1, max_tokens))
        )[:-1]

    addresses = {
        f"{join_random_tokens('..-', 3).lower()}/{join_random_tokens('//.?=(+', 4)}"
        for _ in range(600)
    }
    affixes = [
        (prefix, suffix)
        for prefix in ("", "|", "||", "^", "/")
        for suffix in ("", "|", "^", "*")
    ]
    patterns = {
        prefix + join_random_tokens("./*^?(+", 3) + suffix
        for prefix, suffix in rng.choices(affixes, k=150)
    }
    rules = [
        (rng.choice(["allow", "block"]), pattern)
        for pattern in sorted(patterns)
        if len(pattern) > 5
    ]
    pages_df = table(
        spark, PAGES_SCHEMA, [(0, f"https://{address}#shop") for address in addresses]
    )
    expected = []
    for address in addresses:
        matching_rules = [
            (len(pattern), action, pattern)
            for action, pattern in rules
            if fits(pattern, address)
        ]
        expected.append(
            (
                f"https://{address}#shop",
                *max(matching_rules, default=(0, "unknown", None))[1:],
            )
        )
    assert len({row[2] for row in expected}) > 30
    verdicts_df = filter_urls(
        pages_df, compile_rules(spark, [], rules), otherwise="unknown"
    )
    assert_rows(verdicts_df.select("url", "verdict", "pattern"), expected)
    assert not re.search(
        "Python|Pandas|Arrow(?!Batch)|Cartesian|NestedLoop",
        get_physical_plan(verdicts_df.drop("page_id")),
    )


def test_handles_edge_case_urls(spark):
    long_path = "/en/" + "a/" * 50_000
    cases = [
        (
            "http://WWW.Example.COM/en/x?y#z",
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.example.com/en/",
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.example.com/en/",
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("http://É\n.net/es/\n", "É\n.net", "/es/\n", "net/es/", "block"),
        ("x://net/fr/a://com/", "net", "/fr/a://com/", "net/fr/", "block"),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        ("http://spam.com/", "spam.com", "/", "com/", "allow"),
        ("http://spam.org/", "spam.org", "/", None, "block"),
        ("http://tie.org", "tie.org", "", "tie.org", "block"),
        ("http://tie.organ", "tie.organ", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    edge_case_rules = [
        ("allow", "tie.org", None),
        ("block", "tie.org", ""),
        ("block", None, "/"),
        ("maybe", "org", "/"),
    ]
    rules_df = compile_rules(
        spark,
        [*jobs.SITE_RULES, *edge_case_rules],
        [("block", "^spam^"), ("block", ""), ("block", None)],
    )
    pages_df = with_clashing_columns(
        table(spark, PAGES_SCHEMA, [(None, case[0]) for case in cases])
    )
    verdicts_df = filter_urls(
        pages_df.withColumns(
            dict.fromkeys(("host", "address", "token"), pages_df["url"])
        ),
        rules_df,
    )
    assert_rows(verdicts_df.select("url", "host", "path", "rule", "verdict"), cases)
    assert_keeps_clashing_columns(verdicts_df)


def test_handles_empty_pages_or_rules(spark):
    assert filter_urls(
        table(spark, PAGES_SCHEMA, []), compile_rules(spark, jobs.SITE_RULES, [])
    ).isEmpty()
    assert (
        filter_urls(
            table(spark, PAGES_SCHEMA, [(1, "http://a.b/")]),
            compile_rules(spark, [], []),
        )
        .first()
        .verdict
        == "allow"
    )


def test_job_matches_reference_sql(spark, archives):
    data_dir = archives / "sf0.01"
    assert_rows(
        jobs.url_verdicts(spark, str(data_dir)),
        run_duckdb_query(data_dir, plain_sql.URL_FILTER_SQL),
    )
