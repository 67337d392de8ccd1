"""Test that the longest matching URL rule takes precedence and the model generalizes to unseen hosts.

All URLs in this module are synthetic.
"""

import random

import pytest

from staywise.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlFilter
from staywise.sources.storage import create_small_df
from tests.llm.corpus import VOCABULARY, add_conflicting_columns

RULES = [
    UrlRule(ALLOW, "test"),
    UrlRule(BLOCK, "shop.test", "/en/"),
    UrlRule(ALLOW, "shop.test", "/en/"),
    UrlRule(ALLOW, "www.shop.test", "/en/"),
]


def make_labelled_urls(spark, seed):
    rng, rows = random.Random(seed), []
    for i in range(600):
        blocked = i % 3 == 0
        topic = rng.choice(
            ["casino", "pills", "ads"] if blocked else ["news", "wiki", "roads"]
        )
        site, slug = rng.choices(VOCABULARY, k=2)
        topic_in_host = f"{site}-{topic}.example/{slug}"
        topic_in_path = f"{site}.example/{topic}/{i}"
        rows.append((f"https://{rng.choice([topic_in_host, topic_in_path])}", blocked))
    return create_small_df(
        spark, [*rows, (None, True), ("x://y", None)], "url string, blocked boolean"
    )


@pytest.fixture(scope="module")
def model(spark):
    return UrlFilter.fit(make_labelled_urls(spark, seed=14))


def test_classifies_unseen_urls_by_host_and_path(spark, model):
    rows = model.judge(make_labelled_urls(spark, seed=15).dropna()).collect()
    assert sum((row.verdict == BLOCK) == row.blocked for row in rows) >= 0.99 * len(
        rows
    )


def test_parses_urls_and_applies_longest_matching_rule(spark, model):
    long_path = "/wiki" * 200_000
    cases = {
        "HTTP://WWW.Shop.Test/en/A?x=/y#z": (
            "www.shop.test",
            "/en/A",
            "www.shop.test/en/",
            ALLOW,
        ),
        "http://m.shop.test/en/#top": ("m.shop.test", "/en/", "shop.test/en/", BLOCK),
        "http://shop.test/EN/": ("shop.test", "/EN/", "test/", ALLOW),
        "http://myshop.test/en/": ("myshop.test", "/en/", "test/", ALLOW),
        "http://ba-casino.test/casino/": ("ba-casino.test", "/casino/", "test/", ALLOW),
        "http://ba-casino.example/casino/": (
            "ba-casino.example",
            "/casino/",
            None,
            BLOCK,
        ),
        "http://shop.test?to=http://a.test/": ("shop.test", "", None, ALLOW),
        "://É.test:80/x\ny": ("É.test:80", "/x\ny", None, ALLOW),
        f"http://a.example{long_path}": ("a.example", long_path, None, ALLOW),
        "shop.test/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    urls_df = add_conflicting_columns(
        create_small_df(spark, zip([*cases, *cases]), "url string")
    )
    rows = model.judge(urls_df, RULES).collect()
    assert len(rows) == 2 * len(cases)
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict) == cases[row.url], row.score
    assert model.judge(urls_df.limit(0), RULES).collect() == []


def test_rule_host_is_case_insensitive(spark, model):
    urls_df = create_small_df(spark, [("http://wiki.example/news/",)], "url string")
    assert model.judge(urls_df).first().verdict == ALLOW
    assert (
        model.judge(urls_df, [UrlRule(BLOCK, "Wiki.Example")]).first().verdict == BLOCK
    )


@pytest.mark.parametrize(
    "fields",
    [
        ("deny", "shop.test"),
        (BLOCK, "http://shop.test"),
        (BLOCK, ".test"),
        (BLOCK, "shop.test", "en/"),
        (BLOCK, "shop.test", "/?lang=en"),
    ],
)
def test_rejects_invalid_rules(fields):
    with pytest.raises(ValueError):
        UrlRule(*fields)


def test_model_fit_on_empty_data_allows_all_urls(spark):
    urls_df = make_labelled_urls(spark, seed=16)
    assert {
        row.verdict for row in UrlFilter.fit(urls_df.limit(0)).judge(urls_df).collect()
    } == {ALLOW}
