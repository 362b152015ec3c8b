"""Generate synthetic labelled reviews for tests.

One review is derived from each row of any keyed table or stream. Every random value is a hash of the seed,
a salt and the row key, so the output is deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    current_timestamp,
    get,
    initcap,
    lit,
    lower,
    md5,
    overlay,
    pmod,
    position,
    printf,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from reviewtide.functions.times import SECOND, timestamp_literal
from reviewtide.functions.values import collection_literal
from reviewtide.operators.layout import repartition_small_input
from reviewtide.schemas import CATEGORIES, REVIEW
from reviewtide.sources.folders import Folder

# Label distribution, in percent. The remaining 20% are neutral.
POSITIVE_PERCENT = 50
NEGATIVE_PERCENT = 30

# Five venue types per category, in the same order as CATEGORIES.
_VENUES = (
    ("Guesthouse", "Hostel", "Motel", "Pension", "Auberge"),
    ("Trattoria", "Taverna", "Canteen", "Crêperie", "Grill"),
    ("Lighthouse", "Fortress", "Aquarium", "Viewpoint", "Waterfall"),
    ("Day Trip", "Food Trail", "Night Ramble", "Bike Loop", "Wine Route"),
    ("Tram", "Funicular", "Water Taxi", "Coach Line", "Cable Car"),
    ("Lagoon", "Dunes", "Strand", "Lido", "Sandbar"),
    ("Archive", "Planetarium", "Art House", "Mint", "Shipyard Hall"),
    ("Canyon Run", "Glider Club", "Cave Trek", "Kayak Camp", "Rope Course"),
    ("Paddle Steamer", "Catamaran", "Barge", "Fjord Liner", "Schooner"),
    ("Hot Springs", "Chalets", "Golf Lodge", "Hideaway", "Cabanas"),
)
_TOWN_STARTS = (
    "Alder",
    "Brine",
    "Cedar",
    "Dún",
    "Ember",
    "Fjäll",
    "Gull",
    "Heron",
    "Iris",
    "Juniper",
)
_TOWN_ENDS = ("bay", "bridge", "cliff", "ford", "haven", "mere", "mouth", "wick")
_NAME_WORDS = (
    "amber",
    "copper",
    "hidden",
    "lantern",
    "meadow",
    "northern",
    "olive",
    "royal",
    "silver",
    "willow",
)
# Product name format arguments: 1 = name word, 2 = venue type, 3 = town.
_NAME_FORMATS = ("%1$s %2$s, %3$s", "%3$s's %1$s %2$s")
_USER_WORDS = ("nomad", "rover", "pilgrim", "drifter", "voyager", "rambler")
_USER_NUMBERS = 100_000

_OPINIONS = {
    "positive": "superb charming spotless delightful splendid welcoming flawless serene lovely magical".split(),
    "negative": "awful grimy chaotic dreary shabby hostile cramped dismal sloppy miserable".split(),
    "neutral": "passable ordinary adequate plain middling fair modest routine standard tolerable".split(),
}

# Opening sentence format arguments: 1 = product, 2 = town, 3 = opinion word, 4 = lowercase category.
_OPENINGS = {
    "positive": (
        "Still smiling about %1$s: simply %3$s.",
        "Best day we had in %2$s, thanks to the %3$s people of %1$s.",
        "Book %1$s now, every minute felt %3$s.",
        "Three times at %1$s and each one more %3$s.",
    ),
    "negative": (
        "Save your money, %1$s turned out %3$s.",
        "One %3$s afternoon at %1$s spoiled %2$s for us.",
        "We left %1$s early because everything felt %3$s.",
        "Never again: %1$s is %3$s from start to finish.",
    ),
    "neutral": (
        "No strong feelings about %1$s, which seemed %3$s.",
        "Among the %4$s of %2$s, %1$s counts as %3$s.",
        "Not awful, not superb: %1$s is just %3$s.",
        "An hour at %1$s passed in a %3$s way.",
    ),
}
_FILLER = (
    "We arrived by the morning train.",
    "The usual queue formed around noon.",
    "Tickets are sold at the small kiosk by the gate.",
    "It rained for a short while.",
    "Our group had two children and a large dog.",
    "Parking is behind the old market.",
    "A local guide showed us the way.",
    "The whole visit took about three hours.",
)
_MAX_FILLER_SENTENCES = 5

# Filler words that can be replaced with an opinion word.
_REPLACEABLE = ("usual", "small", "short", "large", "old", "local", "whole", "morning")
_MAX_REPLACEMENTS = 2


class _SeededSampler:
    """Generate deterministic pseudo-random values from a seed and a row key."""

    def __init__(self, key: Column, seed: int):
        self._key, self._seed = key, seed

    def uuid(self) -> Column:
        digest = md5(concat_ws(":", lit(str(self._seed)), self._key.cast("string")))
        return regexp_replace(
            digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
        )

    def below(self, salt: str, limit: int) -> Column:
        return pmod(xxhash64(lit(f"{self._seed}:{salt}"), self._key), lit(limit)).cast(
            "int"
        )

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        return get(
            collection_literal(options, "array<string>"), self.below(salt, len(options))
        )

    def choice_for(
        self, salt: str, column: str, options: Mapping[str, Sequence[str]]
    ) -> Column:
        """Sample from the list in ``options`` keyed by the value of ``column``. All lists must have the same length."""
        (length,) = {len(values) for values in options.values()}
        return get(
            collection_literal(options, "map<string, array<string>>")[col(column)],
            self.below(salt, length),
        )


def replace_first(text: Column, old: Column, new: Column) -> Column:
    """Replace the first occurrence of ``old``, if any. Spark's ``replace`` replaces every occurrence."""
    start = position(old, text)
    return when(start > 0, overlay(text, new, start, F.length(old))).otherwise(text)


def _generate_base_columns(sampler: _SeededSampler) -> dict[str, Column]:
    percent = sampler.below("label", 100)
    label = when(percent < POSITIVE_PERCENT, "positive")
    label = label.when(percent < POSITIVE_PERCENT + NEGATIVE_PERCENT, "negative")
    user_number = sampler.below("user_number", _USER_NUMBERS).cast("string")
    return {
        "review_id": sampler.uuid(),
        "username": concat(sampler.choice("user", _USER_WORDS), user_number),
        "category": sampler.choice("category", CATEGORIES),
        "location": concat(
            sampler.choice("town_start", _TOWN_STARTS),
            sampler.choice("town_end", _TOWN_ENDS),
        ),
        "sentiment_bias": label.otherwise("neutral"),
    }


def _generate_product(sampler: _SeededSampler) -> Column:
    venue = sampler.choice_for("venue", "category", dict(zip(CATEGORIES, _VENUES)))
    name = initcap(sampler.choice("name", _NAME_WORDS))
    return printf(sampler.choice("name_format", _NAME_FORMATS), name, venue, "location")


def _rating(sampler: _SeededSampler) -> Column:
    label = col("sentiment_bias")
    extra_star = sampler.below("rating", 2).cast("long")
    return (
        when(label == "positive", 4 + extra_star)
        .when(label == "negative", 1 + extra_star)
        .otherwise(3)
    )


def _text(sampler: _SeededSampler) -> Column:
    opening = sampler.choice_for("opening", "sentiment_bias", _OPENINGS)
    opinion = sampler.choice_for("opinion", "sentiment_bias", _OPINIONS)
    sentences = array(
        *[
            sampler.choice(f"filler_{index}", _FILLER)
            for index in range(_MAX_FILLER_SENTENCES)
        ]
    )
    filler = F.slice(
        sentences, 1, 1 + sampler.below("filler_length", _MAX_FILLER_SENTENCES)
    )
    return concat_ws(
        " ", printf(opening, "product", "location", opinion, lower("category")), filler
    )


def _inject_opinion_word(sampler: _SeededSampler, index: int) -> Column:
    """Randomly replace at most one word with an opinion word. Neutral reviews are left unchanged."""
    text = col("review_text")
    num_replacements = sampler.below("replacements", _MAX_REPLACEMENTS + 1)
    old = sampler.choice(f"old_{index}", _REPLACEABLE)
    new = sampler.choice_for(f"new_{index}", "sentiment_bias", _OPINIONS)
    should_replace = (col("sentiment_bias") != "neutral") & (index < num_replacements)
    return when(should_replace, replace_first(text, old, new)).otherwise(text)


def synthesize(
    df: DataFrame, key: str, timestamp_col: str, seed: int = 42
) -> DataFrame:
    """Generate one review per row, timestamped from ``timestamp_col``. Rating and text match the sampled label."""
    sampler = _SeededSampler(col("_key"), seed)
    reviews_df = (
        repartition_small_input(
            df.select(col(key).alias("_key"), col(timestamp_col).alias("timestamp"))
        )
        .withColumns(_generate_base_columns(sampler))
        .withColumns(
            {"product": _generate_product(sampler), "rating": _rating(sampler)}
        )
        .withColumn("review_text", _text(sampler))
    )
    for index in range(_MAX_REPLACEMENTS):
        reviews_df = reviews_df.withColumn(
            "review_text", _inject_opinion_word(sampler, index)
        )
    return reviews_df.select(*REVIEW.names)


def sample_reviews(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate ``count`` reviews with timestamps one second apart, ending at the current time."""
    written_at = timestamp_micros(unix_micros(timestamp_literal()) - col("id") * SECOND)
    return synthesize(
        spark.range(count).withColumn("written_at", written_at),
        "id",
        "written_at",
        seed,
    )


def stream_sample_reviews(spark: SparkSession, per_batch: int, seed: int) -> DataFrame:
    """Return an unbounded stream of ``per_batch`` new reviews per micro-batch, using the batch timestamp."""
    rate_df = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", per_batch)
        .load()
    )
    return synthesize(
        rate_df.withColumn("written_at", current_timestamp()),
        "value",
        "written_at",
        seed,
    )


def synthesize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one labelled review per row of the dataset's ``events`` table, treating its timestamps as UTC."""
    events = spark.read.schema("event_id long, ts timestamp").parquet(
        (Folder(spark, data_dir) / "events.parquet").path
    )
    return synthesize(events, "event_id", "ts")
