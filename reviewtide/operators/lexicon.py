"""Per-row token lookups against a table of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from reviewtide.functions.text import digest, distinct_tokens
from reviewtide.operators.joins import lookup_join
from reviewtide.operators.vocabulary import BUCKET_PREFIX, Vocabulary, bucket_of

# Maximum number of entries to send to every task. Larger tables fall back to a join.
MAX_INLINE_ENTRIES = 262_144


class Lexicon:
    """A lookup table with one row per token: the token in the first column, followed by its attributes.

    A small table is looked up in memory during the scan, with no shuffle. A large one gives the same results
    through a join. Lists are sorted ascending by ``order_col``, then by token. If ``hashed`` is set, an
    out-of-vocabulary word falls back to the entry for its hash bucket, if there is one.
    """

    def __init__(
        self,
        entries: DataFrame,
        order_col: str | None = None,
        max_inline: int = MAX_INLINE_ENTRIES,
        hashed: bool = False,
    ):
        self._hashed = hashed
        self.entries = entries
        self.max_inline = max_inline
        self._token = entries.columns[0]
        self._order = [order_col, self._token] if order_col else [self._token]

    @cached_property
    def inline(self) -> pa.Table | None:
        """All entries as a sorted Arrow table, or None if there are more than ``max_inline``."""
        head = self.entries.limit(self.max_inline + 1).toArrow()
        return (
            head.sort_by([(name, "ascending") for name in self._order])
            if head.num_rows <= self.max_inline
            else None
        )

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(self.inline[self._token].combine_chunks(), self._hashed)

    @cached_property
    def has_buckets(self) -> bool:
        return (
            self._hashed
            and not self.entries.filter(
                col(self._token).startswith(BUCKET_PREFIX)
            ).isEmpty()
        )

    def with_sums(
        self, df: DataFrame, tokens_col: str, value_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add an array with the sum of each of ``value_cols`` over the row's distinct known tokens."""
        if self.inline is not None:
            matrix = np.array(
                [self.inline[name].to_numpy() for name in value_cols], dtype=float
            )
            return df.withColumn(output_col, self.vocabulary.sums(tokens_col, matrix))
        sums = array(*[F.sum(name).cast("double") for name in value_cols])
        return self.with_aggregates(
            df,
            tokens_col,
            {output_col: (sums, array_repeat(lit(0.0), len(value_cols)))},
        )

    def with_list(
        self,
        df: DataFrame,
        tokens_col: str,
        value_col: str,
        output_col: str,
        limit: int | None = None,
    ) -> DataFrame:
        """Add an array of ``value_col`` for the row's distinct known tokens, truncated to ``limit`` if given."""
        if self.inline is not None:
            return df.withColumn(
                output_col,
                self.vocabulary.listed(
                    tokens_col, self.inline[value_col].combine_chunks(), limit
                ),
            )
        sorted_values = sort_array(
            collect_list(struct(*self._order, col(value_col).alias("_value")))
        )["_value"]
        empty_array = array().cast(
            f"array<{self.entries.schema[value_col].dataType.simpleString()}>"
        )
        limited_values = (
            sorted_values if limit is None else F.slice(sorted_values, 1, limit)
        )
        return self.with_aggregates(
            df, tokens_col, {output_col: (limited_values, empty_array)}
        )

    def with_aggregates(
        self,
        df: DataFrame,
        tokens_col: str,
        aggregations: Mapping[str, tuple[Column, Column]],
    ) -> DataFrame:
        """Add a column for each aggregation over the row's matching entries, using its default if none match.

        This is the join path, which reads ``df`` twice, so pass all aggregations in a single call.
        """
        matches = lookup_join(
            self.tokens_by_text(df, tokens_col), self.entries, [self._token]
        )
        aggregated = matches.groupBy("_text").agg(
            *[aggregate.alias(name) for name, (aggregate, _) in aggregations.items()]
        )
        filled_cols = {
            name: coalesce(name, default) for name, (_, default) in aggregations.items()
        }
        keyed = df.withColumn("_text", digest(tokens_col))
        return (
            lookup_join(keyed, aggregated, ["_text"], "left")
            .withColumns(filled_cols)
            .drop("_text")
        )

    def tokens_by_text(self, df: DataFrame, tokens_col: str) -> DataFrame:
        """Return the distinct pairs of text ``digest`` (as ``_text``) and lookup token."""
        token = col(self._token)
        text_tokens = df.select(
            digest(tokens_col).alias("_text"),
            explode(distinct_tokens(tokens_col)).alias(self._token),
        )
        if self.has_buckets:
            text_tokens = lookup_join(
                text_tokens,
                self.entries.select(token, lit(True).alias("_listed")),
                [self._token],
                "left",
            )
            lookup_key = when(col("_listed") | token.startswith("_"), token).otherwise(
                bucket_of(token)
            )
            text_tokens = text_tokens.select("_text", lookup_key.alias(self._token))
        return text_tokens.distinct()
