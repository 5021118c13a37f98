"""Test the sweep-based URL filter against brute-force matching of every rule to every URL."""

import random
import re
from collections import Counter

from grandlivre.llm.url_filter import filter_urls, prefix_join
from tests.helpers import get_final_plan, make_df, collect_row_counts
from tests.llm.corpus import with_conflicting_columns

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def brute_force_rule_match(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_filter_matches_brute_force(spark, as_on_a_cluster):
    rng = random.Random(0)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-", "é"], k=rng.randint(1, 4)))

    def generate_path():
        return "/" + "".join(rng.choices("x/\U0010ffff", k=rng.randint(0, 4)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(200)
    ]
    rules += [("net", "/", "block"), ("net", "/", "allow"), ("b", "", "block")]
    urls = [
        f"http://{generate_host()}{generate_path()}{rng.choice(['', '?q=/', '#x'])}"
        for _ in range(400)
    ]
    urls += [
        None,
        "",
        "x.net/",
        "://",
        "a://NET/",
        "a://É.Net",
        "a://xnet/",
        "a://x.net:80/",
    ]
    urls += [
        "a://b?u=c://x.net/",
        "a://x.net/\n/",
        "a://" + "a." * 9000 + "net/" + "x" * 90_000,
    ]
    rows = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    pages = with_conflicting_columns(
        make_df(spark, rows, PAGES), "key", "Host", "winner"
    )
    result = filter_urls(pages, make_df(spark, [*rules, (None, "/", "block")], RULES))
    expected = Counter(
        (page_id, "extra", *brute_force_rule_match(url, rules)) for page_id, url in rows
    )
    assert (
        collect_row_counts(
            result, "page_id", "winner", "host", "path", "rule", "verdict"
        )
        == expected
    )


def test_prefix_join_handles_deeply_nested_prefixes(spark, as_on_a_cluster):
    prefixes = make_df(spark, [("x" * size,) for size in range(150)], "prefix string")
    keys = make_df(spark, [("x" * 140 + "y",), ("",), ("y",)], "key string")
    joined = prefix_join(keys, prefixes)
    assert collect_row_counts(joined, "key") == {
        ("x" * 140 + "y",): 141,
        ("",): 1,
        ("y",): 1,
    }
    assert not re.search("Python|NestedLoop|Cartesian", get_final_plan(joined))


def test_empty_tables(spark):
    pages = make_df(spark, [(1, "a://b/")], PAGES)
    empty_rules = make_df(spark, [], RULES)
    assert collect_row_counts(
        filter_urls(pages, empty_rules, "block"), "rule", "verdict"
    ) == {(None, "block"): 1}
    assert filter_urls(pages.limit(0), empty_rules).collect() == []
