"""URL filtering with explicit rules, falling back to gradient-boosted trees on lexical features.

Blocklists are always out of date, but bad sites tend to have similar URLs. The trees use only lexical
features, so they generalise to unlisted hosts. Training and inference use only Spark SQL functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    instr,
    length,
    lit,
    log2,
    overlay,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    substring_index,
    translate,
    when,
    xxhash64,
)

from reviewtide.llm.boosting import BoostedTrees, fit_boosted_trees
from reviewtide.llm.documents import unnest_columns, nest_columns, evaluate_once
from reviewtide.operators.layout import materialize_with_stats

# Host keywords that indicate adult content, gambling, drug sales, piracy, spam or advertising.
BLOCKLIST_WORDS = (
    *("adult", "escort", "porn", "sex", "xxx"),
    *("bet", "bets", "betting", "casino", "jackpot", "lottery", "poker", "slots"),
    *("pills", "viagra"),
    *("crack", "keygen", "warez"),
    *("phishing", "scam", "spam"),
    *("ads", "adserver", "tracker"),
)

# Pseudo-count that smooths each suffix's block rate towards the overall rate.
_SUFFIX_PRIOR = 20
_LEARNT_FEATURES = ["suffix_share", "suffix_blocked", "suspect_words"]

# Minimum length, blocked URL count and block rate for a host token to be considered suspect.
_SUSPECT_LETTERS = 3
_SUSPECT_URLS = 2
_SUSPECT_SHARE = 0.9


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains, and the paths there that begin alike, such as ``example.org/es/``."""

    verdict: Literal["allow", "block"]
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        rule_host, slash, rule_path = self.pattern.partition("/")
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(
            slash + rule_path
        )


@dataclass(frozen=True)
class UrlModel:
    """A trained URL classifier: trees, suspect host tokens and per-suffix statistics from the training sample."""

    trees: BoostedTrees
    suffixes: DataFrame
    blocked_share: float
    suspect_words: Sequence[str]


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Generate weak labels when no verified ones exist: a ``url`` is ``blocked`` if a host token is in ``words``."""
    is_blocked = arrays_overlap(
        _tokenize_host(_extract_host(col("url"))), lit(list(words))
    )
    return pages.select("url", is_blocked.alias("blocked"))


def augment_with_host_variants(labelled_df: DataFrame) -> DataFrame:
    """Return each row plus a variant with different separators in its host.

    Hyphens become dots. In a host without hyphens, the first dot becomes a hyphen unless it is the only dot.

    A keyword list matches only delimited tokens, so the hosts it blocks are mostly hyphenated, and the trees would
    learn that spurious correlation. Variants have the same tokens and label, which makes hyphens uninformative.
    """
    url = col("url")
    host = _extract_url_part(col("url"), 1)
    hyphenated = regexp_replace(host, r"\A([^.]*+)\.(?=[^.]*+\.)", "$1-")
    variant = when(host.contains("-"), translate(host, "-", ".")).otherwise(hyphenated)
    return labelled_df.withColumn(
        "url", explode(array(url, overlay(url, variant, instr(url, "://") + 3)))
    )


def train_url_model(
    labelled_df: DataFrame,
    max_examples: int = 50_000,
    trees: int = 12,
    max_suspect_words: int = 10_000,
) -> UrlModel:
    """Train on a hash-based sample of at most ``max_examples`` distinct (``url``, ``blocked``) rows.

    The model keeps the ``max_suspect_words`` most frequent tokens that indicate a blocked host in the sample.
    Rows with nulls are dropped. With no examples, or no blocked ones, the model blocks nothing.
    """
    examples = labelled_df.select("url", col("blocked").cast("int")).dropna()
    sampled_urls = (
        examples.distinct().orderBy(xxhash64("url"), "blocked").limit(max_examples)
    )
    sample = materialize_with_stats(_with_lexical_features(sampled_urls))
    sample_size, block_rate = sample.agg(
        F.count("*"), coalesce(avg("blocked"), lit(0.0))
    ).first()
    suffix_stats = sample.groupBy("suffix").agg(
        (F.count("*") / max(sample_size, 1)).alias("suffix_share"),
        (
            (F.sum("blocked") + _SUFFIX_PRIOR * block_rate)
            / (F.count("*") + _SUFFIX_PRIOR)
        ).alias("suffix_blocked"),
    )
    model = UrlModel(
        BoostedTrees([]),
        materialize_with_stats(suffix_stats),
        block_rate,
        _select_suspect_words(sample, max_suspect_words),
    )
    features = [*_lexical_features(), *_LEARNT_FEATURES]
    return replace(
        model,
        trees=fit_boosted_trees(
            _with_learnt_features(sample, model), features, "blocked", trees
        ),
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` (allow or block) columns.

    The host follows the first ``://``, with ASCII letters lower-cased. The path runs from there to ``?`` or ``#``.
    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, ``rule`` is
    null and the URL is blocked when its probability is at least ``threshold``.

    All rows and columns are preserved, except that result columns overwrite any with the same name. A URL that is
    null or lacks ``://`` has an empty host and path, matches no rule and is classified by the trees. URLs are never
    truncated. Identical URLs get the same verdict, and empty input gives empty output.
    """
    lexical_df = _with_lexical_features(nest_columns(pages, col("url")))
    features_df = _with_learnt_features(lexical_df, model)
    host = col("host")
    path = col("path")
    probability = model.trees.probability()
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.pattern))
    patterns = [when(rule.fits(host, path), rule.pattern) for rule in sorted_rules]
    verdicts = [when(rule.fits(host, path), rule.verdict) for rule in sorted_rules]
    results = {
        "host": host,
        "path": path,
        "rule": coalesce(*patterns, lit(None).cast("string")),
        "block_probability": probability,
        "verdict": coalesce(
            *verdicts, when(probability >= threshold, "block"), lit("allow")
        ),
    }
    return unnest_columns(features_df, results)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(
        coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)\??([^#]*)", group
    )


def _extract_host(url: Column) -> Column:
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def _tokenize_host(host: Column) -> Column:
    return array_distinct(split(host, "[^a-z]+"))


def _lexical_features() -> dict[str, Column]:
    url, host, path, query = (col(name) for name in ("url", "host", "path", "query"))

    def count(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def ratio(text: Column, pattern: str) -> Column:
        return count(text, pattern) / greatest(length(text), lit(1))

    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "path_depth": count(path, "[^/]+"),
        "host_depth": count(host, "[^.]+"),
        "host_hyphens": count(host, "-"),
        "host_digit_ratio": ratio(host, "[0-9]"),
        "url_digit_ratio": ratio(url, "[0-9]"),
        "host_entropy": _entropy(host),
        "url_entropy": _entropy(url),
        "parameters": count(query, "[^&]+"),
        "query_length": length(query),
        "suffix_length": length("suffix"),
        "extension_length": length(regexp_extract(path, r"\.([^./]*+)\z", 1)),
    }


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of ``text``, in bits."""

    def add_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(F.replace(text, character, lit(""))) / length(text)
        return acc - probability * log2(probability)

    characters = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    return aggregate(characters, lit(0.0), add_term)


def _with_lexical_features(df: DataFrame) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    parts = {
        "url": url,
        "host": _extract_host(url),
        "path": _extract_url_part(url, 2),
        "query": _extract_url_part(url, 3),
    }
    df = df.select(
        *[name for name in df.columns if name != "url"], evaluate_once(parts)
    )
    df = df.withColumn("suffix", substring_index("host", ".", -1))
    return df.withColumns(
        {name: value.cast("double") for name, value in _lexical_features().items()}
    )


def _select_suspect_words(sample: DataFrame, max_words: int) -> list[str]:
    words = sample.select(explode(_tokenize_host(col("host"))).alias("word"), "blocked")
    word_stats = words.groupBy("word").agg(
        F.sum("blocked").alias("urls"), avg("blocked").alias("share")
    )
    is_predictive = (col("urls") >= _SUSPECT_URLS) & (col("share") >= _SUSPECT_SHARE)
    suspect_df = word_stats.filter(is_predictive & (length("word") >= _SUSPECT_LETTERS))
    return [
        row.word
        for row in suspect_df.orderBy(desc("urls"), "word").limit(max_words).collect()
    ]


def _with_learnt_features(df: DataFrame, model: UrlModel) -> DataFrame:
    matches = F.filter(
        _tokenize_host(col("host")), lambda word: word.isin(list(model.suspect_words))
    )
    joined = df.join(broadcast(model.suffixes), "suffix", "left").withColumn(
        "suspect_words", size(matches) * 1.0
    )
    return joined.fillna({"suffix_share": 0.0, "suffix_blocked": model.blocked_share})
