"""Tests that URL rules apply exactly and the Markov models match a reference implementation.

All URLs in these tests are synthetic.
"""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from doorstep.llm import jobs, url_filter
from doorstep.llm.url_filter import Rule
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import random_words

PAGE_COLUMNS = "page_id url"


def test_longest_matching_rule_takes_precedence(frame):
    expected = {
        "https://A.Example.NET/en/X?q=1": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/en/#top": (
            "example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://É.org/fr/a://b\nc": ("É.org", "/fr/a://b\nc", "org/fr/", "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None),
        "http://example.net:80/en/": ("example.net:80", "/en/", None),
        "http://planet/" + "🙂a" * 20_000: ("planet", "/" + "🙂a" * 20_000, None),
        **dict.fromkeys([None, "", "example.net/en/"], ("", "", None)),
    }
    classified = url_filter.classify_urls(
        frame(list(enumerate(expected)), PAGE_COLUMNS), jobs.URL_RULES
    )
    rows = sorted(classified.collect())
    assert [row[1 : 5 if row.rule else 4] for row in rows] == list(expected.values())
    assert {row.verdict for row in rows} == {"allow", "block"}


def _log_likelihood(url: str, train_urls: list[str], order: int) -> float:
    def iter_transitions(text):
        padded = "\x02" * order + text + "\x03"
        for pos in range(order, len(padded)):
            yield [padded[pos - length : pos] for length in range(order + 1)], padded[
                pos
            ]

    transition_counts = defaultdict(Counter)
    total = 0.0
    for contexts, char in (
        step for text in train_urls for step in iter_transitions(text)
    ):
        for context in contexts:
            transition_counts[context][char] += 1
    for contexts, char in iter_transitions(url):
        prob = 1 / 256
        for counts in filter(None, map(transition_counts.get, contexts)):
            prob = (counts[char] + len(counts) * prob) / (counts.total() + len(counts))
        total += math.log(prob)
    return total


@pytest.mark.parametrize("huge", [False, True])
def test_log_likelihood_ratios_match_witten_bell_reference(request, spark, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(2)
    urls = ["".join(rng.choices("ab/é🙂", k=rng.randrange(9))) for _ in range(60)]
    rows = [(url, rng.choice([True, False, None])) for url in urls]
    accepted, rejected = (
        [url for url, label in rows if label is target] for target in (True, False)
    )
    ratios = url_filter.log_likelihood_ratios(
        spark.createDataFrame(rows, "url string, accepted boolean"), F.lit(True), 3
    )

    def expected_ratio(url):
        difference = _log_likelihood(url, accepted, 3) - _log_likelihood(
            url, rejected, 3
        )
        return difference / (len(url) + 1)

    assert_same_rows(ratios, [(url, label, expected_ratio(url)) for url, label in rows])


def test_model_generalizes_to_urls_without_matching_rule(frame):
    rng = random.Random(3)
    topics = {
        "allow": ["science", "history", "recipes"],
        "block": ["casino", "pills", "jackpot"],
    }

    def make_url(domain, verdict):
        subdomain, slug = random_words(rng, 2)
        return f"https://{subdomain}.{domain}/{rng.choice(topics[verdict])}/{slug}"

    matched_urls = [make_url("good.test", "allow") for _ in range(300)]
    matched_urls += [make_url("bad.test", "block") for _ in range(300)]
    expected = rng.choices(list(topics), k=100)
    pages = frame(
        list(enumerate([make_url("other.test", v) for v in expected] + matched_urls)),
        PAGE_COLUMNS,
    )
    rules = [Rule("good.test", "/", allow=True), Rule("bad.test", "/", allow=False)]
    classified = sorted(
        url_filter.classify_urls(pages, rules).filter("rule IS NULL").collect()
    )
    assert (
        sum(row.verdict == verdict for row, verdict in zip(classified, expected)) >= 95
    )


def test_allows_all_rows_without_rules(frame):
    rows = [(None, None), (1, "http://a.test/"), (1, "http://a.test/")]
    classified = url_filter.classify_urls(frame(rows, PAGE_COLUMNS), []).select(
        "page_id", "verdict"
    )
    assert_same_rows(classified, [(page_id, "allow") for page_id, _ in rows])
    assert url_filter.classify_urls(frame([], PAGE_COLUMNS), jobs.URL_RULES).isEmpty()


def test_classifies_sample_pages_without_python_udfs(spark, sample_dir):
    classified = jobs.url_verdicts(spark, sample_dir)
    assert classified.count() == jobs.read_table(spark, sample_dir, "pages").count()
    assert "Python" not in get_physical_plan(
        classified
    ) and "Arrow" not in get_physical_plan(classified)
