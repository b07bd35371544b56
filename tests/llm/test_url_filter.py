import random
import re

from tacticmap.llm.queries import URL_RULES, corpus_table, url_filter
from tacticmap.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules, rule_table
from tests.llm.corpus import to_multiset, has_clashing_columns, with_clashing_columns

RESULT_COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string").repartition(3)


def evaluate_url_rules(url, rules, default=ALLOW):
    """Return the URL's host, path, matching rule and verdict by checking every rule."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, tail = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + tail
    matches = [
        (
            len(rule.host + rule.path),
            len(rule.host),
            rule.host + rule.path,
            rule.verdict,
        )
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return host, path, *max(matches, default=(0, 0, None, default))[2:]


def test_longest_matching_rule_takes_precedence(spark):
    # All URLs are synthetic.
    expected = {
        "http://Example.COM/en/a?b#c": (
            "example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://www.example.com/EN/": ("www.example.com", "/EN/", "com/", ALLOW),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "http://example.com?/en/": ("example.com", "", None, ALLOW),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, ALLOW),
        "x://net/fr/y://example.com/": (
            "net",
            "/fr/y://example.com/",
            "net/fr/",
            BLOCK,
        ),
        "http://example.net/es": ("example.net", "/es", None, ALLOW),
        "http://É.example.net/es/\n": ("É.example.net", "/es/\n", "net/es/", BLOCK),
        "example.net/es/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    result_df = apply_url_rules(
        pages(spark, list(enumerate(expected))), rule_table(spark, URL_RULES)
    )
    assert {row.url: row[2:] for row in result_df.collect()} == expected


def test_nested_rules_and_edge_cases_match_brute_force(unkind_spark):
    rng = random.Random(0)

    def random_host():
        return ".".join(rng.choices(["a", "ab", "a-b", "é", ""], k=rng.randrange(1, 5)))

    def random_path():
        return "".join(
            rng.choices(["/x", "/xy", "/", "/\U0010ffff"], k=rng.randrange(4))
        )

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), random_host(), random_path())
        for _ in range(200)
    ]
    rules += [Rule(ALLOW, "twice", ""), Rule(BLOCK, "twice", "")]
    urls = [(n, f"http://{random_host()}{random_path()}") for n in range(600)]
    urls += [(None, "http://twice"), (1, ""), (2, "://")]
    urls += [(3, f"http://{'a.' * 5000}a{'/x' * 50_000}")]
    urls += urls[:1] * 200
    invalid_rules = [
        Rule(None, "a", "/"),
        Rule(BLOCK, None, "/"),
        Rule(BLOCK, "TWICE", None),
    ]
    rules_df = unkind_spark.createDataFrame(rules + invalid_rules)
    pages_df = with_clashing_columns(pages(unkind_spark, urls), "host", "verdict")
    rows = apply_url_rules(
        pages_df, with_clashing_columns(rules_df), "review"
    ).collect()
    assert to_multiset(rows, *RESULT_COLUMNS) == to_multiset(
        (n, *evaluate_url_rules(url, rules, "review")) for n, url in urls
    )
    assert has_clashing_columns(rows)


def test_empty_tables(spark):
    assert (
        apply_url_rules(pages(spark, []), rule_table(spark, URL_RULES)).collect() == []
    )
    (row,) = apply_url_rules(
        pages(spark, [(1, "a://b/c")]), rule_table(spark, []), BLOCK
    ).collect()
    assert (row.rule, row.verdict) == (None, BLOCK)


def test_query_matches_brute_force_without_python_udfs(spark, sample_dir, python_steps):
    urls = corpus_table(spark, sample_dir, "pages").select("page_id", "url").collect()
    expected = [(page_id, *evaluate_url_rules(url, URL_RULES)) for page_id, url in urls]
    assert to_multiset(url_filter(spark, sample_dir).collect()) == to_multiset(expected)
    assert not python_steps()
