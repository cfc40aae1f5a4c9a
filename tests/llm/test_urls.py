import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from kerbside.llm import queries, urls
from tests.llm.support import sample, get_sample_dir, with_extra_columns, make_words
from tests.support import create_df, sort_rows, get_physical_plan, rows

RULE_MATCH_CASES = [
    ("http://a.net/x", "a.net", "/x", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://a.net", "a.net", "", None, None),
    ("http://a.net?x=/", "a.net", "", None, None),
    ("http://internet/", "internet", "/", None, None),
    (
        "HTTP://M.Example.NET/en/1?q#f",
        "m.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.com/de/#x?y", "example.com", "/de/", "example.com/de/", "block"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, None),
    ("x://É.org/fr/a\nb://c.net/", "É.org", "/fr/a\nb://c.net/", "org/fr/", "allow"),
    ("a.net/x", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def make_labelled_urls(seed, count):
    """Yield synthetic (url, rejected) pairs with 10% label noise. Spam hosts use gambling keywords."""
    rng = random.Random(seed)
    for name in make_words(seed, count):
        is_spam = rng.random() < 0.3
        host = (
            "-".join(rng.sample(["win", "casino", "bets", "777", "bonus"], 2))
            if is_spam
            else name
        )
        yield f"https://{host}.example/{rng.randrange(10**6)}", is_spam != (
            rng.random() < 0.1
        )


def marked(url):
    return b"\xfe" + url.encode() + b"\xff"


def fit_witten_bell(examples, order=4, smoothing=8):
    next_byte_counts = defaultdict(Counter)
    for data in map(marked, examples):
        for i in range(1, len(data)):
            for length in range(min(i, order) + 1):
                next_byte_counts[data[i - length : i]][data[i]] += 1

    def mean_log_likelihood(url):
        data, total = marked(url), 0
        for i in range(1, len(data)):
            prob = 1 / 256
            for counts in filter(
                None,
                (
                    next_byte_counts[data[i - length : i]]
                    for length in range(min(i, order) + 1)
                ),
            ):
                prob = (counts[data[i]] + smoothing * len(counts) * prob) / (
                    counts.total() + smoothing * len(counts)
                )
            total += math.log(prob)
        return total / (len(data) - 1)

    return mean_log_likelihood


def test_longest_matching_rule_takes_precedence(spark):
    pages = create_df(spark, "url string", RULE_MATCH_CASES)
    assert rows(urls.apply_rules(pages, queries.URL_RULES)) == sort_rows(
        RULE_MATCH_CASES
    )
    tied_rules = [urls.Rule("allow", "a.net"), urls.Rule("block", "a.net")]
    assert urls.apply_rules(pages.limit(1), tied_rules).first().verdict == "block"


def test_log_ratios_match_reference_models(spark):
    train_df = create_df(
        spark, "url string, rejected boolean", make_labelled_urls(1, 300)
    )
    train_rows = train_df.collect()
    accepted_model, rejected_model = (
        fit_witten_bell(url for url, label in train_rows if label == target)
        for target in (False, True)
    )
    test_df = create_df(
        spark, "url string", [*make_labelled_urls(2, 30), *RULE_MATCH_CASES]
    )
    for row in urls.score(test_df, urls.train(train_df)).collect():
        assert row.log_ratio == pytest.approx(
            rejected_model(row.url or "") - accepted_model(row.url or "")
        )


def test_model_does_not_prune_rare_ngrams(spark):
    examples = [("https://common.example/", False)] * 20_000 + [
        (url, True) for url, _ in make_labelled_urls(5, 20)
    ]
    expected = Counter(
        int.from_bytes(b"\x01" + data[start:stop], "big")
        for data in (marked(url) for url, _ in examples)
        for stop in range(2, len(data) + 1)
        for start in range(max(stop - 5, 0), stop)
    )
    ngrams = urls.train(
        create_df(spark, "url string, rejected boolean", examples)
    ).grams
    assert (
        dict(
            ngrams.selectExpr("gram", "accepted_count + rejected_count AS n")
            .filter("n > 0")
            .collect()
        )
        == expected
    )


def test_scores_match_when_model_is_too_large_to_broadcast(spark, shuffling_spark):
    test_rows = [
        *make_labelled_urls(2, 100),
        *RULE_MATCH_CASES,
        *[(None,)] * 50,
        ("http://a.com/" + "x" * 300_000,),
    ]
    results = []
    for session in (spark, shuffling_spark):
        model = urls.train(
            create_df(
                session, "url string, rejected boolean", make_labelled_urls(1, 300)
            )
        )
        pages = with_extra_columns(
            create_df(session, "url string", test_rows),
            "row",
            "page",
            "block",
            "log_ratio",
        )
        results.append(urls.score(pages, model, block_urls=16))
    broadcast_df, joined_df = results
    assert joined_df.columns == broadcast_df.columns and rows(joined_df) == rows(
        broadcast_df
    )
    assert "CoGroups" in get_physical_plan(
        joined_df
    ) and "Exchange" not in get_physical_plan(broadcast_df)
    assert urls.score(pages.limit(0), model).collect() == []


def test_probabilities_are_calibrated_on_unseen_urls(spark):
    model = urls.train(
        create_df(spark, "url string, rejected boolean", make_labelled_urls(3, 6000))
    )
    scored = urls.score(
        create_df(spark, "url string, rejected boolean", make_labelled_urls(4, 2000)),
        model,
    )
    y_true, y_prob = np.array(
        scored.select("rejected", "reject_probability").collect(), float
    ).T
    assert np.mean((y_prob > 0.5) == y_true) > 0.87
    for mask in (y_prob > 0.5, y_prob <= 0.5):
        assert y_prob[mask].mean() == pytest.approx(y_true[mask].mean(), abs=0.05)


def test_every_url_gets_a_verdict(spark):
    input_rows = [
        *RULE_MATCH_CASES,
        *RULE_MATCH_CASES,
        ("http://a.com/" + "x" * 300_000,),
    ]
    pages = with_extra_columns(
        create_df(spark, "url string", input_rows), "host", "verdict", "rejected"
    )
    actual = urls.filter_urls(pages, queries.URL_RULES).collect()
    rule_verdicts = {url: verdict for url, *_, verdict in RULE_MATCH_CASES}
    assert len(actual) == len(input_rows) and {row.rejected for row in actual} == {
        "extra"
    }
    for row in actual:
        assert row.verdict == (
            rule_verdicts.get(row.url)
            or ("block" if row.reject_probability > 0.5 else "allow")
        )
    assert set(
        rows(urls.filter_urls(pages, []).select("verdict", "reject_probability"))
    ) == {("allow", 0.5)}
    assert urls.filter_urls(pages.limit(0), queries.URL_RULES).collect() == []


def test_predictions_agree_with_rules_on_sample(spark):
    actual = queries.url_verdicts(spark, get_sample_dir("sf0.1")).collect()
    assert sort_rows((row.page_id,) for row in actual) == sort_rows(
        sample("pages", "page_id", scale="sf0.1")
    )
    assert (
        np.mean(
            [
                (row.reject_probability > 0.5) == (row.verdict == "block")
                for row in actual
                if row.rule
            ]
        )
        > 0.85
    )
