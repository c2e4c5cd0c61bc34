import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from basinframe import llm
from basinframe.llm import jobs
from basinframe.llm.url_filter import MarkovRatio, fit_logistic
from tests.llm.corpus import read_stored_rows, with_colliding_columns
from tests.support import assert_rows, collect_rows, table

URL_PARSE_CASES = [
    (None, "", "", None),
    ("", "", "", None),
    ("example.net/en/", "", "", None),
    ("http://a.net", "a.net", "", None),
    ("http://net/", "net", "/", "net/"),
    ("http://a.net?x=/en/", "a.net", "", None),
    ("http://internet/", "internet", "/", None),
    ("http://a.net:80/", "a.net:80", "/", None),
    ("HTTP://WWW.Example.NET/en/A#b?c", "www.example.net", "/en/A", "example.net/en/"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/"),
    ("x://É.org/fr/\n://b.net/", "É.org", "/fr/\n://b.net/", "org/fr/"),
    ("http://example.com/de", "example.com", "/de", None),
    ("http://a.org/" + "x" * 50_000, "a.org", "/" + "x" * 50_000, None),
]


def pages(spark, rows):
    return with_colliding_columns(table(spark, "page_id long, url string", rows))


def generate_urls(seed, words, count):
    rng = random.Random(seed)
    parts = (rng.choices(words.split(), k=3) for _ in range(count))
    return [f"https://{a}-{b}.example/{c}/{rng.randrange(10**4)}" for a, b, c in parts]


def test_parses_edge_case_urls_and_applies_rules(spark):
    rows = [(n or None, *fields) for n, fields in enumerate(URL_PARSE_CASES)] * 2
    actual = llm.judge_urls(pages(spark, [row[:2] for row in rows]), jobs.URL_RULES)
    assert_rows(
        actual.select("page_id", "host", "path", "rule"), [(n, *f) for n, _, *f in rows]
    )
    assert {verdict for (verdict,) in collect_rows(actual.select("verdict"))} == {
        "allow",
        "block",
    }


def test_longest_matching_rule_takes_precedence_on_sample(spark, data_dir):
    actual = {
        row[0]: row[1:5] for row in collect_rows(jobs.url_verdicts(spark, data_dir))
    }
    for page_id, url in read_stored_rows(data_dir, "pages", "page_id", "url"):
        host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            (rule.name, rule.verdict)
            for rule in jobs.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best_match = max(
            matching_rules,
            key=lambda match: len(match[0]),
            default=(None, actual[page_id][3]),
        )
        assert actual.pop(page_id) == (host, path, *best_match)
    assert not actual


def test_model_classifies_unseen_urls(spark, either_plan):
    words = {
        "allow": "river library science museum news",
        "block": "casino jackpot pills bonus win",
    }
    labelled = [
        (url, verdict)
        for verdict in words
        for url in generate_urls(0, words[verdict], 300)
    ]
    examples = table(spark, "url string, verdict string", labelled)
    model = llm.train_url_model(examples)
    unseen = [
        (url, verdict)
        for verdict in words
        for url in generate_urls(1, words[verdict], 100)
    ]
    actual = llm.judge_urls(
        pages(spark, enumerate(url for url, _ in unseen)), [], model
    )
    assert_rows(actual.select("url", "verdict"), unseen)


def test_labels_use_rules_then_fall_back_to_whole_word_host_matches(spark):
    labelled = [
        ("http://casino.example.net/en/", "allow"),
        ("http://news.net/", "block"),
        ("http://best-CASINO7.example/", "block"),
        ("http://alphabet.example/casino", "allow"),
        ("", "allow"),
    ]
    crawl = pages(spark, enumerate(url or None for url, _ in labelled))
    assert_rows(llm.label_urls(crawl, jobs.URL_RULES), labelled)


def test_model_generalizes_beyond_keywords_without_overblocking_hosts(spark):
    urls = [
        f"http://news.example.com/{lang}/{n}"
        for lang in ("de", "en")
        for n in range(200)
    ]
    urls += generate_urls(0, "river library science museum", 300)
    urls += generate_urls(0, "casino jackpot poker", 100)
    model = llm.train_url_model(
        llm.label_urls(pages(spark, enumerate(urls)), jobs.URL_RULES)
    )
    unseen = [
        ("http://news.example.com/en/7777", "allow"),
        ("http://sciencemuseum.example/river", "allow"),
        ("http://jackpotcasino.example/poker", "block"),
    ]
    actual = llm.judge_urls(
        pages(spark, enumerate(url for url, _ in unseen)), jobs.URL_RULES, model
    )
    assert_rows(actual.select("url", "verdict"), unseen)


def test_smoothed_probabilities_sum_to_one_in_any_context(spark):
    counts = [("a", 5, 1), ("b", 2, 0), ("ab", 2, 0), ("aa", 3, 1), ("aab", 2, 0)]
    model = MarkovRatio(3, table(spark, "gram string, allow long, block long", counts))
    ngrams = [
        (context + chr(code),) for context in ("aa", "ba", "zz") for code in range(256)
    ]
    actual = model.probabilities(table(spark, "gram string", ngrams))
    probs = {ngram: class_probs for ngram, *class_probs in actual.collect()}
    for context, class_index in [("aa", 0), ("aa", 1), ("ba", 0), ("zz", 1)]:
        total = sum(probs[context + chr(code)][class_index] for code in range(256))
        assert total == pytest.approx(1)
    assert probs["aab"][0] > probs["bab"][0] > probs["zzb"][0]


def test_scores_use_all_repeated_ngrams_without_vocabulary_limit(spark):
    def extract_ngrams(url):
        padded = f"\x02\x02\x02\x02{url}\x03"
        return [
            [padded[i - n : i + 1] for n in range(5)] for i in range(4, len(padded))
        ]

    def iter_log_probs(url, label):
        for ngrams in extract_ngrams(url):
            prob = 1 / 256
            for ngram in (
                ngram for ngram in ngrams if distinct_counts[ngram[:-1], label]
            ):
                n_distinct = distinct_counts[ngram[:-1], label]
                total = totals[ngram[:-1], label]
                prob = (repeated_counts.get((ngram, label), 0) + n_distinct * prob) / (
                    total + n_distinct
                )
            yield math.log(prob) / (len(url) + 1)

    # Generate synthetic URLs, each containing two copies of a random slug.
    rng = random.Random(0)
    alphabet = "abcdefghijklmnopqrstuvwxyz0123456789"
    urls = [
        f"a.example/{''.join(rng.choices(alphabet, k=200)) * 2}" for _ in range(700)
    ]
    labelled = [(url, "allow" if n % 10 else "block") for n, url in enumerate(urls)]
    examples = table(spark, "url string, verdict string", labelled)
    train_rows = collect_rows(examples.filter("pmod(xxhash64(url), 5) > 0"))
    counts = Counter(
        (ngram, label)
        for url, label in train_rows
        for ngrams in extract_ngrams(url)
        for ngram in ngrams
    )
    repeated_counts = {
        key: n
        for key, n in counts.items()
        if counts[key[0], "allow"] + counts[key[0], "block"] > 1
    }
    assert len({ngram for ngram, _ in repeated_counts}) > 250_000
    totals = Counter()
    distinct_counts = Counter((ngram[:-1], label) for ngram, label in repeated_counts)
    for (ngram, label), count in repeated_counts.items():
        totals[ngram[:-1], label] += count

    actual = llm.judge_urls(
        pages(spark, enumerate(urls[:30])), [], llm.train_url_model(examples)
    )
    scores = {
        u: sum(iter_log_probs(u, "block")) - sum(iter_log_probs(u, "allow"))
        for u in urls[:30]
    }
    assert dict(actual.select("url", "score").collect()) == pytest.approx(
        scores, abs=1e-9
    )


def test_calibration_recovers_true_odds_despite_class_imbalance():
    score = np.linspace(-8, 8, 401)
    allow = 1e8 * np.exp(-((score + 1) ** 2) / 2)
    block = 1e6 * np.exp(-((score - 2) ** 2) / 2)
    assert fit_logistic(score, allow, block) == pytest.approx((3, -1.5), abs=1e-3)


def test_only_rules_block_without_examples_of_both_classes(spark):
    urls = [f"http://a.net/{n}" for n in range(30)] + ["http://a.com/1"]
    actual = llm.judge_urls(pages(spark, enumerate(urls)), jobs.URL_RULES).filter(
        "rule IS NULL"
    )
    assert_rows(actual.select("verdict", "block_probability"), [("allow", 0.5)])
    assert llm.judge_urls(pages(spark, []), jobs.URL_RULES).isEmpty()
