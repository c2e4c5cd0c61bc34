"""Filter URLs by explicit rules, falling back to a character language model likelihood ratio.

One variable-order Markov model is trained on allowed URLs and another on blocked URLs. A URL's
score is the difference of their per-character log-likelihoods. A logistic function fitted on
held-out URLs calibrates the score into the probability that the URL should be blocked.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinframe.llm.batches import sanitize_text
from basinframe.operators.skew import Lookup, lookup
from basinframe.runtime import materialize, materialize_with_metrics, get_parallelism

# Hostname keywords that indicate gambling, pornography, drug spam or advertising.
UNWANTED_WORDS = """
    bet bets betting casino casinos gambling jackpot lottery poker slots
    adult escort escorts hentai porn porno xxx
    cialis pills viagra
    ads adserver spam warez""".split()

# Control characters used to pad the start and end of a URL.
_START, _END = "\x02", "\x03"
_UNSEEN_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5
_VERDICTS = ("allow", "block")


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """The two language models and the logistic parameters that calibrate their likelihood ratio."""

    ratio: MarkovRatio
    slope: float = 0.0
    intercept: float = 0.0

    def block_probability(self, score: Column) -> Column:
        return 1 / (1 + F.exp(-self.slope * score - self.intercept))


class MarkovRatio:
    """The allow and block models, with Witten-Bell interpolation up to the longest known context.

    ``counts`` holds the ``allow`` and ``block`` counts of each ``gram``. It grows with the crawl,
    so both it and the per-context totals are kept as DataFrames.
    """

    def __init__(self, order: int, counts: DataFrame) -> None:
        self.order, self.counts = order, Lookup(counts)
        totals = self.counts.table.groupBy(_ngram_context(F.col("gram"))).agg(
            *[F.sum(verdict).alias(f"{verdict}_total") for verdict in _VERDICTS],
            *[
                F.count_if(F.col(verdict) > 0).alias(f"{verdict}_kinds")
                for verdict in _VERDICTS
            ],
        )
        self.contexts = Lookup(totals)

    def probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return P(last character | context) under both models for each distinct ``gram``."""
        distinct_ngrams = ngrams.select(F.col("gram").alias("whole")).distinct()
        suffixes = distinct_ngrams.select(
            "whole", _explode_suffixes(F.col("whole"), self.order)
        )
        with_counts = self.counts.join(
            suffixes.select("*", _ngram_context(F.col("gram"))), ["gram"]
        )
        with_totals = self.contexts.join(with_counts, ["context"])
        stat_cols = [
            verdict + stat for verdict in _VERDICTS for stat in ("", "_total", "_kinds")
        ]
        steps = F.sort_array(
            F.collect_list(F.struct(F.length("gram"), *stat_cols))
        ).alias("steps")

        def smoothed_probability(verdict: str) -> Column:
            def interpolate(lower_order: Column, step: Column) -> Column:
                total = step[f"{verdict}_total"]
                types = step[f"{verdict}_kinds"]
                prob = (F.coalesce(step[verdict], F.lit(0)) + types * lower_order) / (
                    total + types
                )
                return F.when(types > 0, prob).otherwise(lower_order)

            return F.aggregate("steps", F.lit(_UNSEEN_PROBABILITY), interpolate).alias(
                verdict
            )

        by_ngram = with_totals.groupBy("whole").agg(steps)
        return by_ngram.select(
            F.col("whole").alias("gram"), *map(smoothed_probability, _VERDICTS)
        )

    def with_scores(self, df: DataFrame, url: Column) -> DataFrame:
        """Add ``score``, the per-character log-likelihood ratio of block to allow."""
        # Key by digest to avoid copying the full URL to each of its n-grams.
        digest = F.unhex(F.md5(url)).alias("digest")
        # Repartition explicitly: URLs are much smaller than their n-grams, so AQE would use few tasks.
        distinct_urls = df.select(digest, url.alias("url")).distinct()
        urls = materialize(
            distinct_urls.repartition(get_parallelism(df.sparkSession), "digest")
        )
        ngrams = urls.select("digest", _explode_ngrams(F.col("url"), self.order))
        # Use decimals so the score does not depend on summation order.
        log_ratio = F.log(F.col("block") / F.col("allow")).cast("decimal(18, 14)")
        ratios = self.probabilities(ngrams).select("gram", log_ratio.alias("log_ratio"))
        score = (F.sum("log_ratio").cast("double") / F.count("*")).alias("score")
        scores = lookup(ngrams, ratios, ["gram"]).groupBy("digest").agg(score)
        return lookup(df.select("*", digest), scores, ["digest"]).drop("digest")


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` for every row.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the
    path from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The
    longest matching rule applies, with ties going to the first listed. If no rule matches,
    ``rule`` and ``verdict`` are null.
    """
    parts = [
        F.regexp_extract("url", r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    ]
    parsed = pages.select("page_id", sanitize_text("url")).withColumns(
        {"host": _ascii_lower(parts[0]), "path": parts[1]}
    )
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    return parsed.withColumn("winner", best_match).select(*parsed.columns, "winner.*")


def label_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    unwanted_words: Sequence[str] = UNWANTED_WORDS,
) -> DataFrame:
    """Assign a heuristic training ``verdict`` to every ``url`` in an unlabelled crawl.

    Rules take precedence. Any other URL, including null, is labelled allow unless its host contains
    an unwanted keyword as a whole word. Rules alone give biased training data: having seen only the
    blocked section of a site, the models would block the rest of it too.
    """
    keywords = F.lit(list(unwanted_words)).cast("array<string>")
    is_unwanted = F.arrays_overlap(F.split("host", "[^a-z]+"), keywords)
    verdict = F.coalesce("verdict", F.when(is_unwanted, "block").otherwise("allow"))
    return apply_url_rules(pages, rules).select("url", verdict.alias("verdict"))


def train_url_model(
    labelled: DataFrame, *, order: int = 5, min_count: int = 2
) -> UrlModel:
    """Train a model on the deduplicated URLs whose ``verdict`` is allow or block.

    Contexts are up to ``order - 1`` characters long. Every n-gram that occurs at least ``min_count``
    times is kept, with no cap on vocabulary size. A fifth of the URLs, selected by hash, is held
    out for calibration. If either split has no examples of one of the verdicts, every URL gets
    probability 0.5.
    """
    url, blocked = F.col("url"), F.col("blocked")
    held_out = F.pmod(F.xxhash64(url), F.lit(_CALIBRATION_FOLDS)) == 0
    examples, class_counts = materialize_with_metrics(
        labelled.filter(F.col("verdict").isin("allow", "block"))
        .select(
            _normalize_url(sanitize_text("url")),
            (F.col("verdict") == "block").alias("blocked"),
        )
        .distinct(),
        {
            "allow": F.count_if(~blocked & ~held_out),
            "block": F.count_if(blocked & ~held_out),
        },
    )

    max_order_counts = (
        examples.filter(~held_out)
        .select(blocked, _explode_ngrams(url, order))
        .groupBy("gram")
        .agg(F.count_if(~blocked).alias("allow"), F.count_if(blocked).alias("block"))
    )
    ngram_counts = (
        max_order_counts.select(
            _explode_suffixes(F.col("gram"), order), "allow", "block"
        )
        .groupBy("gram")
        .agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    )
    ratio = MarkovRatio(
        order, ngram_counts.filter(F.col("allow") + F.col("block") >= min_count)
    )
    model = UrlModel(ratio)
    if not all(class_counts.values()):
        return model

    # A score is a mean of bounded log-ratios, so this histogram has a few thousand rows at most.
    scored = ratio.with_scores(examples.filter(held_out), url)
    bins = scored.groupBy(F.round("score", 2)).agg(
        F.count_if(~blocked), F.count_if(blocked)
    )
    slope, intercept = fit_logistic(
        *np.array(sorted(bins.collect()), float).reshape(-1, 3).T
    )
    return replace(model, slope=slope, intercept=intercept)


def _explode_ngrams(url: Column, order: int) -> Column:
    """Explode a padded URL into n-grams, one ending at each character and one at the end marker."""
    padded = F.concat(F.lit(_START * (order - 1)), url, F.lit(_END))
    ngrams = F.regexp_extract_all(padded, F.lit(rf"(?s)(?=(.{{{order}}}))."), 1)
    return F.explode(ngrams).alias("gram")


def _explode_suffixes(ngram: Column, order: int) -> Column:
    suffixes = F.array(*[F.right(ngram, F.lit(size + 1)) for size in range(order)])
    return F.explode(suffixes).alias("gram")


def _ngram_context(ngram: Column) -> Column:
    return F.left(ngram, F.length(ngram) - 1).alias("context")


def fit_logistic(
    scores: np.ndarray, n_allow: np.ndarray, n_block: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling to per-score counts, weighting both classes equally.

    Platt's smoothed targets keep the coefficients finite even if the classes are separable.
    """
    if not (n_allow.sum() and n_block.sum()):
        return 0.0, 0.0
    negative = n_allow / n_allow.sum()
    positive = n_block / n_block.sum()
    target = positive * (1 - 1 / (n_block.sum() + 2)) + negative / (n_allow.sum() + 2)
    inputs = np.column_stack([scores, np.ones(len(scores))])
    weight = negative + positive
    coefficients = np.zeros(2)
    for _ in range(100):
        fitted = (1 + np.tanh(inputs @ coefficients / 2)) / 2
        hessian = (inputs.T * weight * fitted * (1 - fitted)) @ inputs + 1e-9 * np.eye(
            2
        )
        coefficients += np.linalg.solve(hessian, inputs.T @ (target - weight * fitted))
    return float(coefficients[0]), float(coefficients[1])


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    *,
    block_above: float = 0.9,
) -> DataFrame:
    """Return the ``apply_url_rules`` rows with a ``score``, ``block_probability`` and ``verdict``.

    Rules take precedence. Other URLs are blocked if their probability exceeds ``block_above``.
    If ``model`` is omitted, one is trained on the URLs that match a rule. Null URLs are scored as
    empty strings, and long URLs are not truncated. Duplicate rows and null ids are preserved, extra
    columns are ignored, and empty input returns no rows.
    """
    with_rules = apply_url_rules(pages, rules)
    model = model or train_url_model(with_rules)
    probability = model.block_probability(F.col("score"))
    predicted_verdict = F.when(probability > block_above, "block").otherwise("allow")
    return model.ratio.with_scores(
        with_rules, _normalize_url(F.col("url"))
    ).withColumns(
        {
            "verdict": F.coalesce("verdict", predicted_verdict),
            "block_probability": probability,
        }
    )


def _normalize_url(url: Column) -> Column:
    """Lowercase ASCII letters and strip the scheme to produce the model input."""
    return F.regexp_replace(_ascii_lower(url), r"^[a-z][a-z0-9+.-]*://", "").alias(
        "url"
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
