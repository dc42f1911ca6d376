"""Test URL rules and language-model ratios against reference implementations. URLs are synthetic."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest
import xxhash

from tests.builders import rows
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_words,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.url_filter import (
    RULES_SCHEMA,
    Rule,
    apply_rules,
    filter_urls,
    fit_url_model,
)
from tickloom.session import using_settings
from tickloom.sources.tables import create_local_df


def pages(spark, urls):
    return create_local_df(spark, list(enumerate(urls)), "page_id long, url string")


def generate_urls(count, seed):
    rng = Random(seed)
    topics = (["casino", "pills", "xx1"], ["library", "news", "docs"])
    return [
        (f"https://{word}-{rng.choice(topics[i % 2])}.invalid/{i}", i % 2 == 1)
        for i, word in enumerate(generate_words(count, seed))
    ]


def fit_reference_scorer(urls):
    def extract_ngrams(url):
        padded = f"\2\2\2\2{url}\3"
        return [
            ([padded[i - n : i] for n in range(5)], padded[i])
            for i in range(4, len(padded))
        ]

    next_char_counts = defaultdict(Counter)
    for contexts, character in (ngram for url in urls for ngram in extract_ngrams(url)):
        for context in contexts:
            next_char_counts[context][character] += 1

    def estimate_probability(contexts, character):
        estimate = 1 / 256
        for counts in (next_char_counts[context] for context in contexts):
            if counts.total() >= 2:
                estimate = (counts[character] + len(counts) * estimate) / (
                    counts.total() + len(counts)
                )
        return estimate

    return lambda url: sum(
        math.log(estimate_probability(*ngram)) for ngram in extract_ngrams(url)
    ) / (len(url) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.ORG/es/1?q=/x": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://É.com/de/x://y": ("É.com", "/de/x://y", "com/de/", "block"),
        "http://a.org?next=/": ("a.org", "", None, None),
        "http://a.org:80/": ("a.org:80", "/", None, None),
        "http://cyborg/": ("cyborg", "/", None, None),
        "a.org/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_rows = rows(apply_rules(pages(spark, cases), queries.URL_RULES))
    assert {row[1]: row[2:] for row in result_rows} == cases
    tied_df = apply_rules(
        pages(spark, ["x://a/"]), [Rule("block", "a"), Rule("allow", "a")]
    )
    assert rows(tied_df, "verdict") == [("block",)]


def test_shuffle_join_with_rules_table_matches_reference(spark):
    rng = Random(3)

    def generate_location():
        host = ".".join(rng.choices(["a", "ba", "c", "é"], k=rng.randint(2, 5)))
        path = "/" + "".join(rng.choices("xy/😀", k=rng.randint(2, 9)))
        return "busy.a" if rng.random() < 1 / 3 else host, path

    rules = [
        (rng.choice(["allow", "block"]), *generate_location()) for _ in range(3000)
    ]
    locations = [generate_location() for _ in range(500)] + [
        ("a." * 50_000 + "busy.a", "/xy")
    ]

    def find_longest_match(host, path):
        matches = [
            (len(host_suffix + path_prefix), verdict, host_suffix + path_prefix)
            for verdict, host_suffix, path_prefix in rules
            if path.startswith(path_prefix) and f".{host}".endswith(f".{host_suffix}")
        ]
        return max(matches, default=(0, None, None))[1:]

    rules_df = create_local_df(
        spark, [*rules, ("block", None, "/"), ("block", "a", None)], RULES_SCHEMA
    )
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = apply_rules(
            pages(spark, [f"x://{host}{path}" for host, path in locations]), rules_df
        )
        actual = {row.page_id: (row.verdict, row.rule) for row in result_df.collect()}
    assert actual == {
        page_id: find_longest_match(*location)
        for page_id, location in enumerate(locations)
    }
    assert {verdict for verdict, _ in actual.values()} == {"allow", "block", None}


@pytest.mark.parametrize("verdict", ["deny", None])
def test_unknown_verdict_raises(spark, verdict):
    with pytest.raises(ValueError, match="verdict"):
        apply_rules(pages(spark, []), [Rule(verdict, "a")])


def test_calibrated_verdicts_match_reference_with_duplicate_urls(spark):
    labelled = [
        (
            url.replace(".invalid", ".good.invalid" if accepted else ".bad.invalid"),
            accepted,
        )
        for i, (url, accepted) in enumerate(generate_urls(150, 4))
        for _ in range(1 + i % 3)
    ]
    unmatched_urls = [url for url, _ in generate_urls(40, 5)]

    def fit_log_ratio(examples):
        score_allowed, score_blocked = (
            fit_reference_scorer([u for u, y in examples if y == label])
            for label in (1, 0)
        )
        return lambda url: score_allowed(url) - score_blocked(url)

    def predict_probability(ratio):
        return 1 / (1 + math.exp(-slope * ratio - intercept))

    def is_held_out(url):
        return (
            int.from_bytes(xxhash.xxh64(url.encode(), seed=42).digest(), signed=True)
            % 5
            == 0
        )

    calibration_scorer = fit_log_ratio(
        [(url, y) for url, y in labelled if not is_held_out(url)]
    )
    points = [
        (round(calibration_scorer(url), 3), y)
        for url, y in labelled
        if is_held_out(url)
    ]
    class_counts = Counter(y for _, y in points)
    targets = {
        True: (class_counts[True] + 1) / (class_counts[True] + 2),
        False: 1 / (class_counts[False] + 2),
    }
    slope = intercept = 0.0
    for _ in range(5000):
        errors = [
            (ratio, targets[y] - predict_probability(ratio)) for ratio, y in points
        ]
        slope += 0.02 * (sum(ratio * error for ratio, error in errors) - 0.05 * slope)
        intercept += 0.02 * (sum(error for _, error in errors) - 0.05 * intercept)

    rules = [Rule("allow", "good.invalid"), Rule("block", "bad.invalid")]
    result_rows = filter_urls(
        pages(spark, unmatched_urls + [url for url, _ in labelled]), rules
    ).collect()
    predicted_rows = sorted(row for row in result_rows if row.rule is None)
    expected = list(
        map(predict_probability, map(fit_log_ratio(labelled), unmatched_urls))
    )
    assert len(result_rows) == len(unmatched_urls) + len(labelled)
    assert [row.accept_probability for row in predicted_rows] == pytest.approx(
        expected, abs=1e-6
    )
    assert [row.verdict == "allow" for row in predicted_rows] == [
        p >= 0.5 for p in expected
    ]


def test_log_ratios_match_reference_and_classify_held_out_urls(spark):
    labelled = generate_urls(400, 1)
    held_out = [*generate_urls(100, 2), ("😀", None), ("", None)]
    model = fit_url_model(
        create_local_df(spark, labelled, "url string, accepted boolean")
    )
    scored_rows = rows(
        model.score(create_local_df(spark, held_out, "url string, accepted boolean"))
    )
    score_allowed, score_blocked = (
        fit_reference_scorer([u for u, y in labelled if y == label]) for label in (1, 0)
    )
    assert [row[2] for row in scored_rows] == pytest.approx(
        [score_allowed(r[0]) - score_blocked(r[0]) for r in scored_rows]
    )
    assert all(
        abs(probability - label) < 0.2
        for _, label, _, probability in scored_rows
        if label is not None
    )


def test_allows_edge_case_rows_when_no_url_matches_a_rule(spark):
    urls = [None, "", "x://a.net/", "x://a.net/", "x://a.net/" + "é/" * 100_000]
    result_df = filter_urls(
        with_conflicting_columns(pages(spark, urls)), queries.URL_RULES
    )
    assert rows(result_df, "verdict", "accept_probability") == [("allow", 0.5)] * 5
    assert preserves_conflicting_columns(result_df)
    assert filter_urls(pages(spark, []), []).collect() == []


def test_model_generalizes_rules_to_unmatched_sample_pages(spark, sample_dir):
    verdicts = queries.url_verdicts(spark, sample_dir).collect()
    matched_rows = [row for row in verdicts if row.rule]
    agrees_with_rule = [
        (row.accept_probability >= 0.5) == (row.verdict == "allow")
        for row in matched_rows
    ]
    assert len(verdicts) == 250 and sum(agrees_with_rule) > 0.9 * len(matched_rows)
    assert {row.verdict for row in verdicts if not row.rule} == {"allow", "block"}
