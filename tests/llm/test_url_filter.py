"""Tests for URL rule matching and verdict propagation to aliases. All URLs and pages are synthetic."""

from random import Random

import duckdb
from pyspark.sql import functions as F

from tallyhouse.llm import queries, recipe
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.statements import URL_RULE_VERDICTS
from tallyhouse.llm.url_filter import create_rule_table, with_url_verdicts
from tallyhouse.llm.urls import normalize_url, extract_declared_aliases
from tests.llm import brute_force
from tests.llm.corpus import assert_columns_preserved, table, with_colliding_columns
from tests.support.compare import assert_same_rows
from tests.support.tables import values

PAGES_SCHEMA = "url string, html string"


def make_canonical_link_html(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_sample_matches_reference_sql_without_python_udfs(spark, sample, capsys):
    verdicts_df = queries.url_verdicts(spark, sample)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample}/pages.parquet").create_view("pages")
        assert_same_rows(
            verdicts_df.drop("alias_rule"), conn.sql(URL_RULE_VERDICTS).to_arrow_table()
        )
    verdicts_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan and "NestedLoop" not in plan


def test_applies_longest_matching_rule_and_preserves_edge_case_rows(spark):
    expected = {
        "HTTP://WWW.Example.COM/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/es/http://a.com/": ("net", "/es/http://a.com/", "net/es/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "http://tie.org/": ("tie.org", "/", "tie.org/", "allow"),
        f"http://{'a.' * 20_000}net/fr/": (
            f"{'a.' * 20_000}net",
            "/fr/",
            "net/fr/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    tied_rules = [("block", "TIE.org", "/"), ("allow", "tie.org", "/")]
    invalid_rules = [("block", "", ""), (None, "net", "/"), ("block",)]
    pages_df = with_colliding_columns(
        table(spark, PAGES_SCHEMA, [(url, None) for url in [*expected, *expected]])
    )
    rows = with_url_verdicts(
        pages_df,
        create_rule_table(spark, [*recipe.URL_RULES, *tied_rules, *invalid_rules]),
    ).collect()
    assert len(rows) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert_columns_preserved(rows, "rule")


def test_block_propagates_to_all_aliases_unless_one_is_explicitly_allowed(spark):
    pages = {
        "http://a.org/1": "x" * 500_000
        + make_canonical_link_html("https://bad.net/es/1#top"),
        "http://a.org/2": '<META HTTP-EQUIV="Refresh" content="0; URL=/1">',
        "http://a.org/3": "",
        "http://a.org/3?other": "",
        "http://bad.net/fr/": make_canonical_link_html("//b.org"),
        "http://b.org/": make_canonical_link_html("http://good.com/"),
        "http://c.org/": make_canonical_link_html("http://d.org/"),
    }
    redirect_rows = [
        ("http://a.org/3", "http://hop.org/"),
        ("https://hop.org/", "http://a.org/2"),
        (None, "http://c.org/"),
    ]
    redirects_df = table(spark, "url string, target string", redirect_rows)
    rules_df = create_rule_table(spark, recipe.URL_RULES)
    verdicts_df = with_url_verdicts(
        table(spark, PAGES_SCHEMA, pages.items()), rules_df, redirects_df
    )
    assert values(verdicts_df, "url", "verdict", "alias_rule") == [
        ("http://a.org/1", "block", "net/es/"),
        ("http://a.org/2", "block", "net/es/"),
        ("http://a.org/3", "block", "net/es/"),
        ("http://a.org/3?other", "allow", None),
        ("http://b.org/", "allow", "com/"),
        ("http://bad.net/fr/", "block", None),
        ("http://c.org/", "allow", None),
    ]


def test_declared_aliases_are_resolved_against_page_url(spark):
    expected = {
        make_canonical_link_html("d?x=1&amp;y=2"): "://a.org/b/d?x=1&y=2",
        make_canonical_link_html("../../e/./f/.."): "://a.org/e/",
        make_canonical_link_html("?page=2"): "://a.org/b/c?page=2",
        "<link href='/g' rel='alternate canonical'/>": "://a.org/g",
        "<link rel=canonical href=HTTP://H.org>": "://h.org/",
        "<meta content=\"5;url='/i'\" http-equiv=refresh>": "://a.org/i",
        '<meta http-equiv="refresh" content="30">': None,
        '<link rel="stylesheet" href="/style">': None,
        make_canonical_link_html("mailto:someone"): None,
        f"<!-- {make_canonical_link_html('/old')} --><script>'{make_canonical_link_html('/code')}'</script>": None,
    }
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(f"http://a.org/b/c?{i}", html) for i, html in enumerate(expected)],
    )
    target_by_url = dict(
        values(
            extract_declared_aliases(pages_df).select(
                "url", normalize_url(F.col("target"))
            )
        )
    )
    assert [
        target_by_url.get(f"http://a.org/b/c?{i}") for i in range(len(expected))
    ] == list(expected.values())


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        with_url_verdicts(
            table(spark, PAGES_SCHEMA, []), create_rule_table(spark, [])
        ).collect()
        == []
    )


def test_connected_components_of_shuffled_chain_star_and_random_edges(spark):
    rng = Random(0)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 400))]
    edges += [(rng.randrange(600, 800), rng.randrange(800, 900)) for _ in range(150)]
    edges_df = table(
        spark, "a long, b long", [*edges, edges[0], (1000, 1000), (1001, None)]
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert dict(values(connected_components(edges_df, "a", "b"))) == expected
