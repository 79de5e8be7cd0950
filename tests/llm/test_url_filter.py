"""Tests for URL filtering with site rules and mined association rules. URLs and labels are synthetic."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tallyfold.llm import queries
from tallyfold.llm.url_filter import ALLOW, BLOCK, classify_urls, mine_url_rules
from tallyfold.sources.tables import read_table
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, table

LABELLED_URL_SCHEMA = "url string, verdict string"


def pages(spark, rows):
    return with_conflicting_columns(table(spark, "page_id long, url string", rows))


def create_site_rules_df(spark, rules):
    return table(spark, "host string, path string, verdict string", rules)


def parts(url):
    host, path, suffix = re.fullmatch(
        r"(?s)([^/?#]*)([^?#]*)(.*)", url.partition("://")[2]
    ).groups()
    return re.sub("[A-Z]", lambda match: match[0].lower(), host), path, suffix


def tokens(url):
    components = zip(("host", "path", "query"), parts(url))
    return {
        f"{prefix}:{word}"
        for prefix, part in components
        for word in re.findall("[a-z0-9]+", part)
    }


def match_site_rules(url):
    host, path, _ = parts(url or "")
    matching_rules = [
        (len(domain + path_prefix), domain + path_prefix, verdict)
        for domain, path_prefix, verdict in queries.SITE_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, None))[1:]


def generate_labelled_urls(seed, count):
    """Yield labelled URLs that are bad only if they contain both "free" and "prizes", with 3% label noise."""
    rng = Random(seed)
    for i in range(count):
        site = rng.choice(["free", "news", "shop"])
        topic = rng.choice(["prizes", "a", "b"])
        is_bad = (site, topic) == ("free", "prizes")
        verdict = BLOCK if is_bad != (rng.random() < 0.03) else ALLOW
        yield f"https://{site}.example/{topic}/{seed}{i}", verdict, is_bad


def test_verdicts_match_reference_on_sample_tables(spark, large_tables):
    urls = dict(
        read_table(spark, large_tables, "pages").select("page_id", "url").collect()
    )
    rows = queries.url_verdicts(spark, large_tables).collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    assert {row.mined_verdict for row in rows} >= {ALLOW, BLOCK}
    for row in rows:
        host, path, rule, verdict = match_site_rules(urls[row.page_id])
        assert row[1:5] == (host, path, rule, verdict or row.mined_verdict or ALLOW)


def test_labels_urls_from_site_rules_or_document_reviews(spark, at_any_size):
    expected = {
        "http://a.net/en/1": ALLOW,
        "http://a.net/en/2.html?page=1": BLOCK,
        "http://a.net/1/3/#1": BLOCK,
        "http://a.net/en/4": BLOCK,
        "http://a.net/en/5": None,
        "http://a.org/en/2": ALLOW,
        "http://a.com/de/none": BLOCK,
    }
    unlabelled = [
        None,
        "",
        "http://a.net/en/9",
        "http://a.net/?id=/2",
        "http://a.net/" + "2" * 30,
    ]
    reviews = [
        (1, 1, 0),
        (2, 0, None),
        (3, 1, 1),
        (4, 1, 0),
        (4, 0, 0),
        (5, None, 0),
        (None, 0, 1),
    ]
    labelled_df = queries.labelled_urls(
        pages(spark, enumerate([*expected, *unlabelled] * 2)),
        with_conflicting_columns(
            table(spark, "doc_id long, quality int, toxic int", reviews)
        ),
        create_site_rules_df(spark, queries.SITE_RULES),
    )
    assert_rows_equal(labelled_df, expected.items())


def test_classifies_edge_case_urls(spark, at_any_size):
    urls = [
        *[
            None,
            "",
            "example.org/es/",
            "://",
            "://org/",
            "http://example.org",
            "http://.org/",
        ],
        *[
            "HTTP://WWW.Example.ORG/es/x",
            "http://É.example.org/ES/",
            "http://notexample.org/es/",
        ],
        *[
            "http://a.org?next=http://b.com/de/",
            "http://a.com:80/de/",
            "http://a.com/de/\n#x?y",
        ],
        *[
            "http://a.example.org/en/19",
            "http://" + "a." * 50_000 + "com/fr/" + "b/" * 50_000,
        ],
    ]
    rows = [*enumerate(urls), *[(None, urls[7])] * 60]
    empty_mined_df = mine_url_rules(
        table(spark, LABELLED_URL_SCHEMA, [(None, BLOCK), ("a://b", None)])
    )
    site_rules_df = create_site_rules_df(
        spark, [*queries.SITE_RULES * 2, (None, "/", BLOCK), ("com", None, BLOCK)]
    )
    classified_df = classify_urls(pages(spark, rows), site_rules_df, empty_mined_df)
    expected = [(page_id, *match_site_rules(url)) for page_id, url in rows]
    assert_rows_equal(
        classified_df.select(classified_df.columns[:5]),
        [(*r[:4], r[4] or ALLOW) for r in expected],
    )
    assert classify_urls(
        pages(spark, []), create_site_rules_df(spark, []), empty_mined_df
    ).isEmpty()


def test_mined_rules_match_brute_force(spark):
    examples = [row[:2] for row in generate_labelled_urls("x", 600)]
    itemset_counts, rule_counts = Counter(), Counter()
    for url, verdict in examples:
        for size in range(1, 5):
            for itemset in combinations(sorted(tokens(url)), size):
                itemset_counts[itemset] += 1
                rule_counts[itemset, verdict] += 1
    rules = {
        key: n / itemset_counts[key[0]]
        for key, n in rule_counts.items()
        if n >= max(20, 0.8 * itemset_counts[key[0]])
    }
    expected = [
        (itemset, verdict, confidence, rule_counts[itemset, verdict] / 600)
        for (itemset, verdict), confidence in rules.items()
        if all(
            rules.get((subset, verdict), 0) < confidence
            for subset in combinations(itemset, len(itemset) - 1)
        )
    ]
    mined_df = mine_url_rules(
        with_conflicting_columns(table(spark, LABELLED_URL_SCHEMA, examples * 2))
    )
    assert_rows_equal(mined_df.drop("rarest"), expected)
    for rule in mined_df.collect():
        assert itemset_counts[(rule.rarest,)] == min(
            itemset_counts[(token,)] for token in rule.tokens
        )

    holdout = list(generate_labelled_urls("y", 100))
    allowlist_df = create_site_rules_df(spark, [("free.example", "/prizes/y1", ALLOW)])
    classified_df = classify_urls(
        pages(spark, [(n, r[0]) for n, r in enumerate(holdout)]), allowlist_df, mined_df
    )
    blocked_ids = [
        (n,)
        for n, (url, _, is_bad) in enumerate(holdout)
        if is_bad and "/y1" not in url
    ]
    assert_rows_equal(
        classified_df.filter(classified_df.verdict == BLOCK).select("page_id"),
        blocked_ids,
    )


@pytest.mark.parametrize("verdicts", [(ALLOW, BLOCK), (BLOCK, ALLOW)])
def test_block_takes_precedence_for_equal_length_site_rules(spark, verdicts):
    site_rules_df = create_site_rules_df(
        spark, zip(["a.org", "org"], ["/", "/en"], verdicts)
    )
    empty_mined_df = mine_url_rules(table(spark, LABELLED_URL_SCHEMA, []))
    assert (
        classify_urls(
            pages(spark, [(1, "x://a.org/en")]), site_rules_df, empty_mined_df
        ).first()[4]
        == BLOCK
    )


def test_long_shared_path_does_not_cause_combinatorial_explosion(spark):
    shared_path = "/".join(f"part{i}" for i in range(60))
    examples = [(f"http://spam.example/{shared_path}/{i}", BLOCK) for i in range(30)]
    mined_df = mine_url_rules(table(spark, LABELLED_URL_SCHEMA, examples))
    assert_rows_equal(
        mined_df.select("tokens"),
        [([t],) for t in tokens(f"x://spam.example/{shared_path}")],
    )


def test_low_support_rule_is_not_pruned_among_ten_frequent_tokens(spark):
    url_template = "https://www.big.example/a/b/c/{}?utm=x&ref=y"
    examples = [(url_template.format(f"casino/{n}"), BLOCK) for n in range(30)]
    examples += [(url_template.format(n), ALLOW) for n in range(30, 1000)]
    examples += [
        (f"http://other.net/{n}", BLOCK if n < 1870 else ALLOW)
        for n in range(1000, 3000)
    ]
    mined_df = mine_url_rules(table(spark, LABELLED_URL_SCHEMA, examples))
    classified_df = classify_urls(
        pages(spark, [(1, url_template.format("casino"))]),
        create_site_rules_df(spark, []),
        mined_df,
    )
    assert_rows_equal(
        classified_df.select("verdict", "mined_rule", "confidence"),
        [(BLOCK, "path:casino", 1)],
    )


def test_mined_rules_match_brute_force_for_long_urls(spark, at_any_size):
    rng, examples = Random(0), []
    itemset_counts, rule_counts = Counter(), Counter()
    for i in range(240):
        segments = [
            segment for segment in ["a/twin", "b/c/d", *"efghi"] if rng.random() < 0.8
        ]
        is_bad = {"a/twin", "b/c/d", "e"} <= set(segments)
        verdict = BLOCK if is_bad != (rng.random() < 0.05) else ALLOW
        url = f"http://long.example/{'/'.join(segments)}"
        examples.append((f"{url}/{i}", verdict))
        for size in range(1, 13):
            for itemset in combinations(sorted(tokens(url)), size):
                itemset_counts[itemset] += 1
                rule_counts[itemset, verdict] += 1
    assert any(len(itemset) > 10 and n >= 20 for itemset, n in itemset_counts.items())
    rules = {
        key: n / itemset_counts[key[0]] for key, n in rule_counts.items() if n >= 20
    }
    expected = [
        (itemset, verdict, confidence, rule_counts[itemset, verdict] / 240)
        for (itemset, verdict), confidence in rules.items()
        if confidence >= 0.8
        and all(
            rules.get((subset, verdict), 0) < confidence
            for subset in combinations(itemset, len(itemset) - 1)
        )
    ]
    assert_rows_equal(
        mine_url_rules(table(spark, LABELLED_URL_SCHEMA, examples)).drop("rarest"),
        expected,
    )
