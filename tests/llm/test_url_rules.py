"""Tests for sweep-line URL rule matching against a brute-force check of every rule on every URL."""

from __future__ import annotations

import re
from random import Random

from tests.comparison import assert_matches_sql, create_duckdb_connection
from tests.llm.corpus import sort_rows, table, with_conflicting_columns
from tests.tables import rows_of
from wattledger.llm import queries, sql
from wattledger.llm.url_rules import classify_urls


def collect_url_verdicts(spark, pages, rules, **options) -> list[tuple]:
    pages = with_conflicting_columns(table(spark, pages, "page_id bigint, url string"))
    rules = with_conflicting_columns(
        table(spark, rules, "host string, path string, verdict string")
    )
    return rows_of(classify_urls(pages, rules, **options))


def match_rules_brute_force(page_id, url, rules) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule_name = max(matching_rules, default=("allow", None))
    return page_id, host, path, rule_name, verdict


def test_nested_rules_over_many_ranges_match_brute_force(spark):
    rng = Random(3)

    def generate_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_length: int) -> str:
        return rng.choice(
            [
                "",
                *["/" + "".join(rng.choices("ab/.!😀", k=rng.randint(0, max_length)))]
                * 7,
            ]
        )

    rules = [
        (generate_host(3), generate_path(2), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [
        f"https://{generate_host(4)}{generate_path(4)}{rng.choice(['', '?q=/a', '#/b'])}"
        for _ in range(1500)
    ]
    urls += ["http://A.B/a"] * 700
    urls += [
        None,
        "",
        "a.b/a",
        "://",
        "x://a..b./",
        "http://É/a://b/",
        "h://" + "a." * 9000 + "b/a",
    ]
    pages = [
        *enumerate(urls),
        (None, urls[0]),
        (None, None),
        (1, urls[1]),
        (1, urls[2]),
    ]
    expected = sort_rows(match_rules_brute_force(*page, rules) for page in pages)
    assert collect_url_verdicts(spark, pages, rules) == expected
    assert len({row[3] for row in expected}) > 30


def test_handles_edge_case_rules_and_breaks_ties(spark):
    rules = [
        (None, "/", "block"),
        ("x", "/", None),
        ("x", "a", "block"),
        ("x", "/#", "block"),
        ("Y", None, "allow"),
    ]
    rules += [
        ("z", "/", "allow"),
        ("z", "/", "block"),
        ("a.w", "/", "allow"),
        ("w", "/aa", "block"),
    ]
    pages = enumerate(["s://x/", "s://sub.y", "s://z/", "s://a.w/aa", "s://z"])
    assert [
        row[3:] for row in collect_url_verdicts(spark, pages, rules, default="review")
    ] == [
        (None, "review"),
        ("y", "allow"),
        ("z/", "block"),
        ("a.w/", "allow"),
        (None, "review"),
    ]


def test_handles_empty_rules_or_pages(spark):
    assert collect_url_verdicts(spark, [(1, "s://x/a")], []) == [
        (1, "x", "/a", None, "allow")
    ]
    assert collect_url_verdicts(spark, [], [("x", "/", "block")]) == []


def test_query_matches_reference_sql(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert (
        assert_matches_sql(
            verdicts_df,
            create_duckdb_connection(sample_dir),
            sql.load_sql("url_verdicts"),
        )
        > 0
    )
