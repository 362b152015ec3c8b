"""Topic modelling of recurring complaint themes.

A topic model fitted on full reviews mostly finds filler and venue names, so the text is first reduced
to complaint subjects in three steps that learn their vocabulary from the data:

1. Find opinion words: words much more frequent in negative reviews than in other reviews, or vice versa.
2. Find complaints: sentences in negative reviews with a negative opinion word or a negated positive one.
3. Find subjects: words that often follow an article and are often the only token left in a complaint after
   removing opinion words and stop words, as in "The shower was filthy". Words that only frame or intensify
   an opinion meet neither condition.

Each step produces a table that is joined, so rare words need not be dropped and the fit needs no sampling.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    log,
    posexplode,
    replace,
    size,
    sort_array,
    split,
    struct,
    when,
)

from reviewtide.functions.sentiment import is_negative_band
from reviewtide.functions.text import digest, distinct_words, words
from reviewtide.operators.joins import lookup_join
from reviewtide.operators.layout import (
    coalesce_for_aggregation,
    materialize_with_stats,
    pin,
    repartition_small_input,
)
from reviewtide.operators.ranking import top_n_per_group
from reviewtide.operators.running import with_row_index
from reviewtide.operators.vocabulary import Vocabulary
from reviewtide.sources.datasets import read_table

NUM_THEMES = 12
WORDS_PER_THEME = 6

# Minimum review count for an opinion word, and minimum lift between negative and other reviews in either direction.
MIN_OPINION_REVIEWS = 10
OPINION_LIFT = 2.0

# Minimum shares of a subject's mentions in which it is the only candidate word, and in which it follows an article.
MIN_LONE_SHARE = 0.1
MIN_ARTICLE_SHARE = 0.25

# Maximum number of topic model features. The most frequent subjects get half, and all others share the rest.
NUM_FEATURES = 1 << 17

# English articles and possessives.
_ARTICLES = ["the", "a", "an", "my", "our", "its", "their"]

# English negations. "t" is what remains of "n't" after tokenization.
_NEGATIONS = ["not", "never", "hardly", "t"]
_SENTENCE_END = r"[.!?\n]+"

_ITERATIONS = 30

# Weight of lift (specificity to a theme) relative to frequency when ranking a theme's words.
_LIFT_WEIGHT = 0.7


def _strip_venue_name() -> Column:
    """Remove the venue name from the text, so a poorly reviewed venue's name is not mistaken for an opinion word."""
    return replace(
        coalesce("review_text", lit("")), coalesce("product", lit("")), lit(" ")
    )


def find_opinion_words(scored_df: DataFrame) -> DataFrame:
    """Return each opinion ``word``, with ``disapproves`` true if it indicates negative reviews and false otherwise."""
    reviews_df = scored_df.select(
        is_negative_band().alias("is_negative"), _strip_venue_name().alias("text")
    )
    class_counts = [
        count_if("is_negative").alias("negative"),
        count_if(~col("is_negative")).alias("other"),
    ]
    totals = reviews_df.agg(*class_counts).first()
    lift = ((col("negative") + 1) / (totals.negative + 1)) / (
        (col("other") + 1) / (totals.other + 1)
    )
    return (
        repartition_small_input(reviews_df)
        .select("is_negative", explode(distinct_words("text")).alias("word"))
        .groupBy("word")
        .agg(*class_counts, count("*").alias("reviews"))
        .filter(
            (col("reviews") >= MIN_OPINION_REVIEWS)
            & ~lift.between(1 / OPINION_LIFT, OPINION_LIFT)
        )
        .select("word", (lift > 1).alias("disapproves"))
    )


def _extract_mentions(texts_df: DataFrame, opinion_words_df: DataFrame) -> DataFrame:
    """Return each complaint's candidate subjects, flagging sole candidates and those that follow an article."""
    stop_words = [
        part
        for word in StopWordsRemover.loadDefaultStopWords("english")
        for part in word.split("'")
    ]
    word = col("word")
    is_negative_word = col("disapproves")
    tokens_df = (
        texts_df.select(
            "text_id",
            "reviews",
            posexplode(split("text", _SENTENCE_END)).alias("sentence", "text"),
        )
        .select("text_id", "reviews", "sentence", words("text").alias("words"))
        .select("*", posexplode("words").alias("place", "word"))
        .withColumn("after_article", get("words", col("place") - 1).isin(_ARTICLES))
        .drop("words", "place")
    )
    candidate = when(is_negative_word.isNull() & ~word.isin(stop_words), word)
    sentences = lookup_join(tokens_df, opinion_words_df, ["word"], "left").groupBy(
        "text_id", "reviews", "sentence"
    )
    is_negated = bool_or(word.isin(_NEGATIONS))
    sentences = sentences.agg(
        when(is_negated, bool_or(~is_negative_word))
        .otherwise(bool_or(is_negative_word))
        .alias("is_complaint"),
        collect_set(candidate).alias("words"),
        collect_set(when(col("after_article"), candidate)).alias("after_article"),
    )
    return (
        sentences.filter("is_complaint")
        .withColumn("word", explode("words"))
        .select(
            "text_id",
            "reviews",
            "word",
            (size("words") == 1).alias("is_alone"),
            array_contains("after_article", word).alias("after_article"),
        )
    )


def _rank_subjects(mentions_df: DataFrame) -> DataFrame:
    """Return each subject ``word`` with its zero-based ``rank`` by descending mention count."""

    def weighted_share(flag_column: str) -> Column:
        return F.sum(col("reviews") * col(flag_column).cast("long")) / F.sum("reviews")

    is_subject = (weighted_share("is_alone") >= MIN_LONE_SHARE) & (
        weighted_share("after_article") >= MIN_ARTICLE_SHARE
    )
    counts_df = mentions_df.groupBy("word").agg(
        F.sum("reviews").alias("mentions"), is_subject.alias("is_subject")
    )
    subjects_df = counts_df.filter(col("is_subject") & (col("mentions") > 1))
    return with_row_index(subjects_df, [desc("mentions"), "word"], "rank").select(
        "word", "rank"
    )


def _fit_lda(vectors_df: DataFrame, themes: int, seed: int) -> LDAModel:
    """Fit an LDA model with variational Bayes, using the full dataset in each iteration.

    A review mentions only a few subjects, and Spark's sparse default prior would lock them into their randomly
    initialized theme. The prior is therefore uniform, and the first iteration almost fully replaces the initialization.
    """
    lda = LDA(
        k=themes,
        seed=seed,
        maxIter=_ITERATIONS,
        subsamplingRate=1.0,
        learningOffset=0.01,
        docConcentration=[1.0],
        optimizeDocConcentration=False,
    )
    return lda.fit(coalesce_for_aggregation(vectors_df))


def _describe_themes(assignments_df: DataFrame) -> DataFrame:
    """Return each theme's top words by relevance (Sievert and Shirley, 2014), penalizing words common to all themes.

    Words are counted in the reviews assigned to the theme, so subjects that share a feature are never confused.
    """
    counts_df = (
        assignments_df.select("theme_id", explode("subjects").alias("word"))
        .groupBy("theme_id", "word")
        .count()
    )
    relevance = log("count") - _LIFT_WEIGHT * log(
        F.sum("count").over(Window.partitionBy("word"))
    )
    order_by = [desc("relevance"), "word"]
    top_df = top_n_per_group(
        counts_df.withColumn("relevance", relevance),
        ["theme_id"],
        order_by,
        WORDS_PER_THEME,
        "place",
    )
    sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
    return top_df.groupBy("theme_id").agg(sorted_words.alias("theme_words"))


def theme_distribution(
    scored_df: DataFrame,
    themes: int = NUM_THEMES,
    seed: int = 0,
    features: int = NUM_FEATURES,
) -> DataFrame:
    """Return each category's distribution of negative reviews over themes, with each theme's top words.

    Each review is assigned to its dominant theme. Reviews with no subject get a null theme, so
    a category's counts sum to its total number of negative reviews.
    """
    negative_df = scored_df.filter(is_negative_band()).select(
        "category", _strip_venue_name().alias("text")
    )
    negative_df = negative_df.withColumn("text_id", digest("text"))
    texts_df = negative_df.groupBy("text_id", "text").agg(count("*").alias("reviews"))
    mentions_df = materialize_with_stats(
        _extract_mentions(
            texts_df, materialize_with_stats(find_opinion_words(scored_df))
        )
    )
    ranked_df = materialize_with_stats(_rank_subjects(mentions_df))
    n_features = min(ranked_df.count(), features)
    rank = col("rank")
    n_dedicated = features // 2
    feature_index = when(rank < n_dedicated, rank).otherwise(
        n_dedicated + (rank - n_dedicated) % (features - n_dedicated)
    )

    subjects_by_text = lookup_join(mentions_df, ranked_df, ["word"]).groupBy("text_id")
    feature_indices = concat_ws(" ", collect_set(feature_index)).alias("numbers")
    subjects_by_text = subjects_by_text.agg(
        feature_indices, collect_set("word").alias("subjects")
    )
    vocabulary = Vocabulary(pa.array(np.arange(n_features)).cast(pa.string()))
    reviews_df = lookup_join(
        negative_df.drop("text"), subjects_by_text, ["text_id"], "left"
    ).fillna({"numbers": ""})
    vectors_df = pin(
        reviews_df.select(
            "category", "subjects", vocabulary.vector("numbers").alias("features")
        )
    )

    theme_id = lit(None)
    if n_features:
        has_subject = col("subjects").isNotNull()
        model = _fit_lda(
            vectors_df.filter(has_subject).select("features"), themes, seed
        )
        vectors_df = model.transform(vectors_df).withColumn(
            "mix", vector_to_array("topicDistribution")
        )
        theme_id = when(has_subject, array_position("mix", array_max("mix")) - 1)

    assignments_df = materialize_with_stats(
        vectors_df.select(
            "category", "subjects", theme_id.cast("long").alias("theme_id")
        )
    )
    counts_df = assignments_df.groupBy("category", "theme_id").agg(
        count("*").alias("review_count")
    )
    share = col("review_count") / F.sum("review_count").over(
        Window.partitionBy("category")
    )
    summary_df = lookup_join(
        counts_df, _describe_themes(assignments_df), ["theme_id"], "left"
    )
    return summary_df.select(
        "category", "theme_id", "theme_words", "review_count", share.alias("share")
    )


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the recurring themes of negatively scored reviews and their distribution in each category."""
    return theme_distribution(read_table(spark, data_dir, "processed_reviews"))
