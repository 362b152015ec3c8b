"""Heuristic quality filters, applied as a cascade that short-circuits on the first rule to reject a text.

To minimize cost, rules are ordered by how many of the remaining texts they reject per unit of evaluation time.
Rejection rates and timings are measured on a sample. The order affects run time, never which rows are kept.
All rules are Spark SQL expressions and require no shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    least,
    lit,
    reflect,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reviewtide.llm.documents import WORD_PATTERN
from reviewtide.operators.layout import repartition_small_input, with_column_once

_WINDOW_WORDS = 8


@dataclass(frozen=True)
class Rule:
    """A named filter. The ``rejects`` predicate takes a non-null text and its words; a null result keeps the text."""

    name: str
    rejects: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """Sample statistics for a rule: the fraction of texts rejected and the mean evaluation time per text."""

    rule: Rule
    selectivity: float
    nanoseconds: float


def count_word_characters(words: Column) -> Column:
    return F.length(array_join(words, "")).cast("long")


def count_symbols(text: Column) -> Column:
    return regexp_count(text, lit("[#*$%&|<>]")).cast("long")


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return _bind_once(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    ).cast("long")


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate 8-grams. Hashes are used only to skip texts with no duplicates."""
    n_windows = size(words) - _WINDOW_WORDS + 1
    starts = sequence(lit(1), n_windows)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, _WINDOW_WORDS))
    )

    def build_ngram(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start, _WINDOW_WORDS), " ").alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.words == get(sorted_ngrams, i - 1).words) | (
                ngram.words == get(sorted_ngrams, i + 1).words
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(duplicate_starts: Column) -> Column:
        lengths = transform(
            duplicate_starts,
            lambda start, i: least(
                get(duplicate_starts, i + 1) - start, lit(_WINDOW_WORDS)
            ),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    exact_count = _bind_once(
        _bind_once(sort_array(transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(exact_count)
        .cast("long")
    )


def is_too_short(n_words: Column) -> Column:
    return n_words < 20


def is_repetitive(n_words: Column, n_repeat_words: Column) -> Column:
    return 100 * n_repeat_words > 30 * n_words


def _has_abnormal_word_length(text: Column, words: Column) -> Column:
    return ~count_word_characters(words).between(2 * size(words), 15 * size(words))


def _has_mostly_duplicate_lines(text: Column, words: Column) -> Column:
    deduplicated_length = F.length(array_join(array_distinct(split(text, "\n")), "\n"))
    return 2 * deduplicated_length < F.length(text)


def _has_excessive_uppercase(text: Column, words: Column) -> Column:
    return 3 * regexp_count(text, lit(r"\p{Lu}")) > F.length(text)


def _has_excessive_non_alpha_words(text: Column, words: Column) -> Column:
    return 10 * size(F.filter(words, lambda word: ~word.rlike(r"\p{L}"))) > 3 * size(
        words
    )


def _has_excessive_adjacent_repeats(text: Column, words: Column) -> Column:
    return 4 * size(F.filter(words, lambda word, i: word == get(words, i + 1))) > size(
        words
    )


BASE_RULES = (
    Rule("too_short", lambda text, words: is_too_short(size(words))),
    Rule(
        "repeated_passages",
        lambda text, words: is_repetitive(size(words), count_repeated_words(words)),
    ),
)
STYLE_RULES = (
    Rule("odd_word_length", _has_abnormal_word_length),
    Rule("many_symbols", lambda text, words: 4 * count_symbols(text) > size(words)),
    Rule("duplicate_lines", _has_mostly_duplicate_lines),
    Rule("shouting", _has_excessive_uppercase),
    Rule("few_letters", _has_excessive_non_alpha_words),
    Rule("stuttering", _has_excessive_adjacent_repeats),
)


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = (*BASE_RULES, *STYLE_RULES),
    sample_size: int = 1_000,
) -> list[RuleEstimate]:
    """Profile each rule on about ``sample_size`` texts and order the rules by rejections per unit of time.

    Only texts that no earlier rule rejects count toward a rule's rank. Ties go to the cheaper rule, and empty
    input preserves the original order.
    """
    texts_df = documents.select("text")
    sample_df, text, words = _with_words(
        texts_df.sample(min(sample_size / max(texts_df.count(), 1), 1.0), seed=0)
    )
    nano_time = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")
    timing_cols = [
        array(
            nano_time, _evaluate_rule(rule, text, words).cast("long"), nano_time
        ).alias(rule.name)
        for rule in rules
    ]
    timings_df = sample_df.select(*timing_cols)
    outcome_groups = (
        timings_df.groupBy(array(*[timings_df[rule.name][1] for rule in rules]))
        .agg(
            F.count("*"),
            array(
                *[
                    F.sum(timings_df[rule.name][2] - timings_df[rule.name][0])
                    for rule in rules
                ]
            ),
        )
        .collect()
    )
    n_sampled = sum(count for _, count, _ in outcome_groups) or 1
    costs = [
        max(sum(durations[i] for _, _, durations in outcome_groups) / n_sampled, 1.0)
        for i in range(len(rules))
    ]

    def count_rejected(rule_idx: int, groups: list) -> int:
        return sum(count for outcomes, count, _ in groups if outcomes[rule_idx])

    pending_indices, remaining_groups, plan = (
        list(range(len(rules))),
        outcome_groups,
        [],
    )
    while pending_indices:
        best_idx = max(
            pending_indices,
            key=lambda i: (count_rejected(i, remaining_groups) / costs[i], -costs[i]),
        )
        plan.append(
            RuleEstimate(
                rules[best_idx],
                count_rejected(best_idx, outcome_groups) / n_sampled,
                costs[best_idx],
            )
        )
        pending_indices.remove(best_idx)
        remaining_groups = [
            group for group in remaining_groups if not group[0][best_idx]
        ]
    return plan


def apply_cascade(
    documents: DataFrame, plan: Sequence[RuleEstimate], with_measures: bool = False
) -> DataFrame:
    """Add ``rejected_by`` (the first rule in the plan to reject the text, or null) and a ``kept`` flag.

    ``with_measures`` also adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``,
    at the cost of computing them for every row. Words are delimited by ASCII whitespace.

    All rows and other columns are preserved; columns with an output name are overwritten. Null text is treated
    as empty and is therefore too short. Text is never truncated. Identical texts get identical results, and
    empty input produces empty output.
    """
    tokenized_df, text, words = _with_words(repartition_small_input(documents))
    rejections = [
        when(_evaluate_rule(step.rule, text, words), step.rule.name) for step in plan
    ]
    output_cols = {"rejected_by": coalesce(*rejections, lit(None).cast("string"))}
    if with_measures:
        output_cols |= {
            "n_words": size(words).cast("long"),
            "word_chars": count_word_characters(words),
            "n_symbols": count_symbols(text),
            "n_dup_lines": count_duplicate_lines(text),
            "n_repeat_words": count_repeated_words(words),
        }
    return (
        tokenized_df.withColumns(output_cols)
        .withColumn("kept", col("rejected_by").isNull())
        .drop(words)
    )


def _with_words(documents: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Tokenize once into a uniquely named column. Return the DataFrame and its text and words columns."""
    text = coalesce(col("text").cast("string"), lit(""))
    words_col = f"words_{uuid.uuid4().hex}"
    return (
        with_column_once(
            documents, words_col, regexp_extract_all(text, lit(WORD_PATTERN), 0)
        ),
        text,
        col(words_col),
    )


def _evaluate_rule(rule: Rule, text: Column, words: Column) -> Column:
    return coalesce(rule.rejects(text, words), lit(False))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` only once regardless of how often ``func`` references it."""
    return transform(array(expr), lambda value: func(value))[0]
