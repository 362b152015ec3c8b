import random
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    assert_true,
    concat,
    lit,
    sequence,
    sha2,
    transform,
)

from reviewtide.llm.quality_rules import (
    BASE_RULES,
    STYLE_RULES,
    RuleEstimate,
    Rule,
    apply_cascade,
    plan_cascade,
)
from tests.llm import corpora
from tests.llm.corpora import (
    make_documents_df,
    sorted_rows,
    edge_case_documents,
    generate_prose,
    split_words,
)

WORDS = generate_prose(1, 60).split()

# Synthetic low-quality texts, keyed by the rule that each one violates.
JUNK = {
    "too_short": " ".join(WORDS[:19]),
    "repeated_passages": " ".join(WORDS[:30] * 2),
    "odd_word_length": " ".join(word * 9 for word in WORDS),
    "many_symbols": " ".join(f"{word}$$$" for word in WORDS),
    "duplicate_lines": "".join(
        f"read the rest\n{word}\nread the rest\n" for word in WORDS
    ),
    "shouting": " ".join(WORDS).upper(),
    "few_letters": " ".join(f"{word} {i}" for i, word in enumerate(WORDS)),
    "stuttering": " ".join(f"{word} {word}" for word in WORDS),
}


def estimates_in_order(rules):
    return [RuleEstimate(rule, 0, 0) for rule in rules]


def reference_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference_counts(spark):
    rng = random.Random(0)
    noise = [
        "".join(
            rng.choices(["a ", "b ", "a\n", " \n", "<", "\r"], [30, 6, 2, 1, 1, 1], k=k)
        )
        for k in range(120)
    ]
    documents = [
        *edge_case_documents(),
        *enumerate(
            [*JUNK.values(), *noise, "a " * 8, "a " * 9, "a\na\r\na\n\n\n"], 100
        ),
    ]
    df = corpora.with_conflicting_columns(make_documents_df(spark, documents))
    result_df = apply_cascade(df, plan_cascade(df), with_measures=True).cache()
    actual = result_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ).collect()
    assert sorted_rows(actual) == sorted_rows(
        reference_metrics(*row) for row in documents
    )
    assert {
        row.kept for row in result_df.where("doc_id between 1 and 4").collect()
    } == {False}
    corpora.assert_columns_preserved(result_df, {"n_words", "kept"})


def test_rules_reject_junk_and_keep_prose_regardless_of_order(spark):
    rules = [*BASE_RULES, *STYLE_RULES]
    df = make_documents_df(
        spark,
        list(
            enumerate(
                [
                    *JUNK.values(),
                    *[generate_prose(seed, 20 + seed) for seed in range(50)],
                ]
            )
        ),
    )
    forward, backward = (
        apply_cascade(df, estimates_in_order(order)).collect()
        for order in (rules, rules[::-1])
    )
    assert {row.text: row.rejected_by for row in forward if not row.kept} == {
        text: name for name, text in JUNK.items()
    }
    assert {row.doc_id for row in backward if not row.kept} == set(range(len(JUNK)))


def test_orders_rules_by_marginal_selectivity_per_cost(spark):
    def slow_predicate(text, words):
        digests = transform(
            sequence(lit(1), lit(2_000)), lambda i: sha2(concat(text, i), 512)
        )
        return array_max(digests).isNotNull() & (F.size(words) % 2 == 0)

    rules = [
        Rule("slow", slow_predicate),
        Rule("idle", lambda text, words: F.size(words) < 0),
        Rule("cheap", lambda text, words: F.size(words) % 4 == 0),
    ]
    plan = plan_cascade(
        make_documents_df(spark, [(size, "word " * size) for size in range(200)], 1),
        rules,
    )
    assert [(step.rule.name, step.selectivity) for step in plan] == [
        ("cheap", 0.25),
        ("slow", 0.5),
        ("idle", 0),
    ]
    assert plan[1].nanoseconds > 4 * plan[0].nanoseconds


def test_cascade_short_circuits_on_first_rejection(spark):
    raising_rule = Rule(
        "trap", lambda text, words: assert_true(F.size(words) >= 20).isNotNull()
    )
    result_df = apply_cascade(
        make_documents_df(spark, [(1, "short"), (2, generate_prose(1, 30))]),
        estimates_in_order([BASE_RULES[0], raising_rule]),
    )
    assert sorted(result_df.select("doc_id", "rejected_by").collect()) == [
        (1, "too_short"),
        (2, None),
    ]


def test_cascade_plan_has_no_shuffle_or_python_udf(spark, tmp_path):
    make_documents_df(spark, [(1, "text")]).write.parquet(str(tmp_path / "documents"))
    df = spark.read.parquet(str(tmp_path / "documents"))
    plan = (
        apply_cascade(df, plan_cascade(df), with_measures=True)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow", "Pandas"))


def test_handles_empty_input(spark):
    plan = plan_cascade(make_documents_df(spark, []))
    assert [step.rule for step in plan] == [*BASE_RULES, *STYLE_RULES]
    assert apply_cascade(make_documents_df(spark, []), plan).collect() == []
