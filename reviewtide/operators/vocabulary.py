"""Match each row's tokens against an in-memory vocabulary.

Tokens are passed as one space-separated string per row. Spark has no constant-time map lookup and runs
higher-order array functions in interpreted mode, so this step uses Arrow batches, which is about four
times as fast. It requires no shuffle and supports streaming DataFrames.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, crc32, lit
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPARSE_VECTOR = 0

# An out-of-vocabulary word may map to the entry ``_hash_<n>``, where n is its CRC-32 modulo HASH_BUCKETS.
# Saved models depend on this value. Tokens that start with an underscore are not words and are never hashed.
HASH_BUCKETS = 1 << 17
BUCKET_PREFIX = "_hash_"


def bucket_of(word: Column) -> Column:
    return concat(lit(BUCKET_PREFIX), crc32(word.cast("binary")) % HASH_BUCKETS)


def get_bucket_name(word: str) -> str:
    """Return the hash bucket name for a Python string, matching ``bucket_of``."""
    return f"{BUCKET_PREFIX}{zlib.crc32(word.encode()) % HASH_BUCKETS}"


def _distinct_row_token_pairs(
    token_lists: pa.ListArray, token_indices: pa.Array, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, token index) pairs as two arrays."""
    pairs = pc.add(
        pc.multiply(pc.list_parent_indices(token_lists), vocab_size), token_indices
    ).drop_null()
    pairs = np.sort(pairs.to_numpy())
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], max(vocab_size, 1))


def _group_by_row(
    row_indices: np.ndarray, values: pa.Array, num_rows: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


class Vocabulary:
    """A token-to-index mapping. Repeated tokens within a row count once.

    If ``hashed`` is set, an out-of-vocabulary word maps to its hash bucket, provided the bucket is in the vocabulary.
    """

    def __init__(self, tokens: pa.Array, hashed: bool = False):
        # Splitting can yield empty strings, which must never match.
        self.known = pc.if_else(pc.equal(tokens, ""), None, tokens)
        self._index, self._buckets = None, None
        if hashed and pc.any(pc.starts_with(tokens, BUCKET_PREFIX)).as_py():
            bucket_names = pa.array(
                [f"{BUCKET_PREFIX}{bucket_id}" for bucket_id in range(HASH_BUCKETS)]
            )
            self._buckets = (
                pc.index_in(bucket_names, self.known).fill_null(-1).to_numpy()
            )

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and token indices of each text's distinct known tokens. Runs inside a task."""
        token_lists = pc.ascii_split_whitespace(texts)
        encoded = token_lists.flatten().dictionary_encode()
        return _distinct_row_token_pairs(
            token_lists,
            self._positions(encoded.dictionary).take(encoded.indices),
            len(self.known),
        )

    def _positions(self, tokens: pa.Array) -> pa.Array:
        """Return each token's index, or null if unknown. Each task builds and caches the lookup on its first batch."""
        if self._index is None:
            vocab_bytes = self.known.cast(pa.binary()).to_numpy(zero_copy_only=False)
            self._index = dict(
                zip(vocab_bytes[::-1], reversed(range(len(vocab_bytes))))
            )
        token_bytes = tokens.cast(pa.binary()).to_numpy(zero_copy_only=False)
        token_indices = np.fromiter(
            map(self._index.get, token_bytes, repeat(-1)), np.int64, len(token_bytes)
        )
        if self._buckets is not None:
            is_unknown = (token_indices < 0) & pc.match_substring_regex(
                tokens, "^[^_]"
            ).to_numpy(zero_copy_only=False)
            checksums = np.fromiter(map(zlib.crc32, token_bytes[is_unknown]), np.int64)
            token_indices[is_unknown] = self._buckets[checksums % HASH_BUCKETS]
        return pa.array(token_indices, mask=token_indices < 0)

    def sums(self, tokens: Column | str, values: np.ndarray) -> Column:
        """Return an array column that sums each row of the ``values`` matrix over the matched token indices."""

        def sum_token_values(texts: pa.Array) -> pa.Array:
            row_indices, token_indices = self.find(texts)
            totals = np.column_stack(
                [
                    np.bincount(row_indices, weights[token_indices], len(texts))
                    for weights in values
                ]
            )
            offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(values)
            return pa.ListArray.from_arrays(offsets, totals.astype(float).ravel())

        return arrow_udf(sum_token_values, "array<double>")(tokens)

    def listed(
        self, tokens: Column | str, values: pa.Array, limit: int | None = None
    ) -> Column:
        """Return an array column of the ``values`` at the matched token indices, in vocabulary order."""

        def collect_token_values(texts: pa.Array) -> pa.Array:
            row_indices, token_indices = self.find(texts)
            if limit is not None:
                within_limit = (
                    np.arange(len(row_indices))
                    - np.searchsorted(row_indices, row_indices)
                    < limit
                )
                row_indices = row_indices[within_limit]
                token_indices = token_indices[within_limit]
            return _group_by_row(row_indices, values.take(token_indices), len(texts))

        return arrow_udf(collect_token_values, ArrayType(from_arrow_type(values.type)))(
            tokens
        )

    def vector(self, tokens: Column | str) -> Column:
        """Encode each row's tokens as a multi-hot sparse MLlib vector."""

        def vectorize(texts: pa.Array) -> pa.Array:
            row_indices, token_indices = self.find(texts)
            fields = {
                "type": np.full(len(texts), _SPARSE_VECTOR, np.int8),
                "size": np.full(len(texts), len(self.known), np.int32),
                "indices": _group_by_row(
                    row_indices, pa.array(token_indices.astype(np.int32)), len(texts)
                ),
                "values": _group_by_row(
                    row_indices, pa.array(np.ones(len(token_indices))), len(texts)
                ),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return arrow_udf(vectorize, VectorUDT())(tokens)


def compute_document_frequencies(df: DataFrame, tokens: Column | str) -> DataFrame:
    """Return each ``token`` with the ``count`` of rows containing it. Only partial counts are shuffled."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_lists = pc.ascii_split_whitespace(batch.column(0))
            encoded = token_lists.flatten().dictionary_encode()
            _, token_indices = _distinct_row_token_pairs(
                token_lists, encoded.indices, len(encoded.dictionary)
            )
            yield pa.record_batch(
                {"token": encoded.dictionary, "count": np.bincount(token_indices)}
            )

    partial_counts = df.select(tokens).mapInArrow(
        count_tokens, "token string, count long"
    )
    return (
        partial_counts.where(col("token") != "")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )
