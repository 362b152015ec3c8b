"""Score texts with an unpruned trigram language model trained on the full corpus.

The model grows with the corpus, so it is never loaded on a single machine. It is stored as a directory of shards,
each a small trie (see ``trigram_trie``) for the contexts that hash to it. Training and scoring both shuffle trigrams
to their shard as compressed payloads, and scores are returned the same way. Each task builds a bounded number of
payloads at a time to avoid tiny payloads. If there are more shards than this fan-out, a payload is routed to a range
of shards (a span) and repartitioned there.

Tasks memory-map a bounded number of common words. All other words are stored in a table, which is joined to the
texts to look up their ids. Only common words are split across shards, so their aggregates are bounded too.

The shard key is the last word of the context. A word too frequent for one shard is split across several, using the
predicted word as a salt, so the full count of each bigram and trigram stays in one shard. Discounts and the totals
of split contexts are aggregated over all shards before smoothing. Scores therefore match those of a single model of
the full corpus for any number of shards, up to rounding of the stored log probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property, partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    expr,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from reviewtide.llm.array_files import memory_map_arrays, write_arrays
from reviewtide.llm.documents import unnest_columns, nest_columns
from reviewtide.llm.tasks import (
    iter_block_slices,
    blocks,
    map_batches,
    retaining_memory,
    settle,
    encode_utf8,
)
from reviewtide.llm.trigram_trie import (
    EMPTY_CONTEXT_STATS,
    ContextStats,
    TrigramCounts,
    Smoothing,
    TrigramTrie,
    build_trie,
    estimate_discounts,
    pair_ids,
    encode_pair_keys,
)
from reviewtide.llm.words import (
    LOWER_CASE,
    Words,
    find_sorted,
    combine_hashes,
    mix64,
    offsets,
    run_start_mask,
    sort_with_indices,
)
from reviewtide.operators.joins import lookup_join
from reviewtide.operators.layout import repartition_small_input
from reviewtide.operators.running import with_row_index
from reviewtide.session import scratch_path
from reviewtide.sources.folders import Folder

_SMOOTHING_COUNT = 0.1
_END_TOKEN_HASH = 0
_WORDS_PER_PART = 1_000_000
_SHARDS_PER_TASK = 4

_TRAINING_PAYLOAD_SCHEMA = "shard long, trigrams binary"
_QUERY_PAYLOAD_SCHEMA = "shard long, origin long, trigrams binary, askers binary"
_EMPTY_SHARD = "empty"

# Per-shard statistics. Each row is either a count to sum by kind and key, or a payload for shard ``key``.
_SHARD_STATS_SCHEMA = "kind string, key long, count long, origin long, pairs binary"

# Scores are summed as fixed-point integers so the result does not depend on summation order.
_FIXED_POINT_SCALE = 1e7
_METRICS = ("score", "base_score", "n_tokens", "n_known", "copies")
_PAYLOAD_BATCH_BYTES = 3 << 20
_MERGE_BATCH_BYTES = 6 << 20
_COUNTS_AT_ONCE = 2_000_000

# Sort keys that only group identical trigrams leave this many bits unused, which speeds up sorting.
_SPARE_BITS = 24
_JOIN_KEY_COLUMNS = ["doc_key", "doc_tag"]


@dataclass(frozen=True)
class RareWords:
    """A ``hash`` to ``id`` lookup table at ``path``. Words in the id range at ``first_ids[i]`` have ``counts[i]``.

    A count can thus be derived from an id without reading the table. n tokens have under sqrt(2 n) distinct counts.
    """

    path: str
    first_ids: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """Training tokens, keyed by 64-bit hash. Rarer tokens have higher ids, and 0 denotes an unknown token.

    Common words are stored in the partition files ``parts``, at 20 bytes each. ``rare`` holds the rest, if any.
    """

    folder: str
    parts: Sequence[int]
    n_parts: int
    n_tokens: int
    n_distinct: int
    id_bytes: int
    rare: RareWords | None

    def __reduce__(self) -> tuple:
        return Vocabulary, tuple(getattr(self, field.name) for field in fields(self))

    @cached_property
    def _arrays(self) -> dict[int, dict[str, np.ndarray]]:
        return {
            part: memory_map_arrays(f"{self.folder}/words-{part}.arrow")
            for part in self.parts
        }

    @cached_property
    def end(self) -> int:
        """The id of the end token."""
        return int(self.find(np.array([_END_TOKEN_HASH]))[0][0])

    def find(
        self, hashes: np.ndarray, rare_rows: pa.StructArray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the id and count of each token in the common words and the joined ``rare_rows``."""
        encoded = pa.array(hashes).dictionary_encode()
        hashes = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy()
        ids = np.zeros(len(hashes), np.int64)
        for part, indices in self._by_part(hashes):
            indices = indices[np.argsort(hashes[indices])]
            positions = find_sorted(self._arrays[part]["hashes"], hashes[indices])
            ranks = self._arrays[part]["ranks"][positions].astype(np.int64)
            ids[indices] = np.where(positions < 0, 0, (ranks + 1) * self.n_parts + part)
        if rare_rows is not None:
            rare_hashes, first_indices = np.unique(
                rare_rows.field("hash").to_numpy(), return_index=True
            )
            ids += np.append(rare_rows.field("id").to_numpy()[first_indices], 0)[
                find_sorted(rare_hashes, hashes)
            ]
        return ids.astype(f"i{self.id_bytes}").take(inverse), self.counts(ids).take(
            inverse
        )

    def counts(self, ids: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(ids), np.int64)
        if self.rare:
            is_rare = ids >= self.rare.first_ids[0]
            counts[is_rare] = self.rare.counts[
                np.searchsorted(self.rare.first_ids, ids[is_rare], "right") - 1
            ]
            ids = np.where(is_rare, 0, ids)
        ranks = ids // self.n_parts
        for part, indices in self._by_part(ids):
            counts[indices] += self._arrays[part]["counts"].take(ranks[indices])
        return counts

    def smoothed(self, counts: np.ndarray) -> np.ndarray:
        """Return additively smoothed unigram probabilities. All unknown tokens share one extra vocabulary entry."""
        return (counts + _SMOOTHING_COUNT) / (
            self.n_tokens + _SMOOTHING_COUNT * (self.n_distinct + 1)
        )

    def unigrams(self, ids: np.ndarray) -> np.ndarray:
        return self.smoothed(self.counts(ids))

    def _by_part(self, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        order, runs = _group_indices_by_label(values & self.n_parts - 1, self.n_parts)
        return ((part, order[run]) for part, run in runs if part in self._arrays)


@dataclass(frozen=True)
class Sharding:
    """Assigns a bigram and the trigrams ending in it to a shard. A word gets one salt bucket per ``quota`` tokens."""

    n_shards: int
    quota: int
    fan_out: int

    @property
    def spans(self) -> list[int]:
        """The number of shards a payload covers at each routing stage. The last value is always 1."""
        spans = [1]
        while spans[0] * self.fan_out < self.n_shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def is_split(self, counts: np.ndarray) -> np.ndarray:
        return counts >= self.quota

    def shards(
        self, prev_word: np.ndarray, word: np.ndarray, prev_counts: np.ndarray
    ) -> np.ndarray:
        """Return each bigram's shard. Nothing is stored under an unknown word, so any shard can serve it."""
        n_buckets = np.where(
            prev_counts > 0, prev_counts // self.quota + 1, self.n_shards
        )
        salted_key = mix64(prev_word).view(np.int64) ^ _hash_to_range(
            mix64(word.astype(np.int64)).view(np.int64), n_buckets
        )
        return _hash_to_range(mix64(salted_key).view(np.int64), self.n_shards)


@dataclass(frozen=True)
class LanguageModel:
    """The location of a trained model and the parameters shared by its shards.

    ``opening`` is the back-off weight applied up front for a text's first word, if that word's context is split.
    """

    vocabulary: Vocabulary
    sharding: Sharding
    smoothing: Smoothing | None = None
    opening: float = 0.0

    def shards_of(self, trigrams: np.ndarray) -> np.ndarray:
        return self.sharding.shards(
            trigrams[1], trigrams[2], self.vocabulary.counts(trigrams[1])
        )


def train_language_model(
    documents: DataFrame,
    folder: str | None = None,
    shard_tokens: int = 800_000,
    common_words: int = 1 << 22,
    fan_out: int = 1024,
) -> LanguageModel:
    """Count all trigrams in ``text`` and write the model to ``folder`` (default: a new shared scratch directory).

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. A null text yields
    only the end token. Rows are not deduplicated. Empty input produces an empty vocabulary.

    Each task holds at most ``common_words`` words, plus the end token and the words of its own texts, and builds at
    most ``fan_out`` payloads at a time. Neither affects scores, apart from rounding of the stored log probabilities.
    """
    if fan_out < 2:
        raise ValueError(f"Parcels cannot be dealt out with a fan-out of {fan_out}.")
    with retaining_memory(documents.sparkSession):
        return _train(documents, folder, shard_tokens, common_words, fan_out)


def _train(
    documents: DataFrame,
    folder: str | None,
    shard_tokens: int,
    common_words: int,
    fan_out: int,
) -> LanguageModel:
    spark = documents.sparkSession
    model_folder = Folder(spark, folder or scratch_path(spark, "language-model"))
    model_folder.create()
    texts = repartition_small_input(documents.select("text")).select(
        encode_utf8("text").alias("text")
    )

    partial_counts = map_batches(texts, _count_tokens, "hash long, count long")
    counts = settle(partial_counts.groupBy("hash").agg(F.sum("count").alias("count")))
    vocabulary = _write_vocabulary(counts, model_folder.path, common_words)
    n_shards = max(math.ceil(vocabulary.n_tokens / shard_tokens), 1)
    quota = max(
        shard_tokens // 8, int(vocabulary.rare.counts[0]) + 1 if vocabulary.rare else 1
    )
    model = LanguageModel(vocabulary, Sharding(n_shards, quota, fan_out))

    staging_folder = Folder(spark, scratch_path(spark, "trigram-counts"))
    staging_folder.create()
    counts_folder = staging_folder.path
    unsmoothed_model = spark.sparkContext.broadcast(model)
    payloads = _route_payloads_to_shards(
        texts,
        unsmoothed_model,
        _build_training_payloads,
        _reroute_training_payloads,
        _TRAINING_PAYLOAD_SCHEMA,
    )

    def count_shard(rows: pa.Table) -> pa.Table:
        return _count_shard(unsmoothed_model.value, counts_folder, rows)

    shard_stats = settle(
        payloads.groupBy("shard").applyInArrow(count_shard, _SHARD_STATS_SCHEMA)
    )
    grouped_stats = shard_stats.filter(~col("kind").isin("pairs", "shard")).groupBy(
        "kind", "key"
    )
    model = _with_global_totals(
        model, grouped_stats.agg(F.sum("count").alias("count")).toArrow()
    )
    broadcast_model = spark.sparkContext.broadcast(model)

    def write_shard(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        if any(rows["counted"].to_pylist()):
            _write_shard(
                broadcast_model.value,
                counts_folder,
                shard,
                rows["pairs"].drop_null().to_pylist(),
            )
        else:
            write_arrays(
                _shard_path(broadcast_model.value, shard),
                {_EMPTY_SHARD: np.zeros(1, np.uint8)},
            )
        return rows.select(["shard"]).slice(0, 1)

    partial_pairs = shard_stats.filter(col("kind") == "pairs").select(
        "key", "origin", "pairs"
    )
    pair_totals = partial_pairs.groupBy("key").applyInArrow(
        _sum_split_pairs, "shard long, pairs binary"
    )
    counted_shards = shard_stats.filter(col("kind") == "shard").select(
        col("key").alias("shard"), lit(True).alias("counted")
    )
    all_shards = spark.range(n_shards, numPartitions=1).toDF("shard")
    shard_inputs = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [pair_totals, counted_shards, all_shards],
    )

    # These rows are small relative to the work they trigger, so Spark must not coalesce their partitions by size.
    shard_inputs = shard_inputs.repartition(
        max(n_shards // _SHARDS_PER_TASK, spark.sparkContext.defaultParallelism),
        "shard",
    )
    settle(shard_inputs.groupBy("shard").applyInArrow(write_shard, "shard long"))
    return model


def score_texts(
    documents: DataFrame, model: LanguageModel, passes: int = 2
) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` and two log10 probabilities of the text: ``base_score`` and ``score``.

    ``base_score`` uses unigrams with add-0.1 smoothing; ``score`` uses the trigram model. Texts are scored in
    ``passes`` hash buckets, each materialized before the next starts, to bound shuffle disk usage.

    All rows and their other columns are preserved; columns with the same name as a result are overwritten. A null
    or empty text yields only the end token. Texts are never truncated. Duplicate rows and rows with a null or
    non-unique id each get the score of their own text. Empty input produces empty output.
    """
    with retaining_memory(documents.sparkSession):
        return _score(documents, model, passes)


def _score(documents: DataFrame, model: LanguageModel, passes: int) -> DataFrame:
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    text = encode_utf8("text")
    join_keys = [
        coalesce(col("doc_id").cast("long"), xxhash64(text)).alias("doc_key"),
        F.hash(text).alias("doc_tag"),
    ]
    texts = repartition_small_input(documents.select("doc_id", "text")).select(
        *join_keys, text.alias("text")
    )
    totals_schema = ", ".join(
        ["doc_key long", "doc_tag int", *[f"{name} long" for name in _METRICS]]
    )

    def score_bucket(bucket: int) -> DataFrame:
        bucket_texts = texts.filter(pmod(F.hash("doc_key"), lit(passes)) == bucket)
        payloads = _route_payloads_to_shards(
            bucket_texts,
            broadcast_model,
            _build_query_payloads,
            _reroute_query_payloads,
            _QUERY_PAYLOAD_SCHEMA,
        )
        partial_results = map_batches(
            _rebalance_payloads(payloads),
            partial(_score_query_payloads, broadcast_model),
            "origin long, answers binary",
        )
        return settle(
            partial_results.groupBy("origin").applyInArrow(_added_up, totals_schema)
        )

    sums = reduce(DataFrame.union, map(score_bucket, range(passes))).groupBy(
        *_JOIN_KEY_COLUMNS
    )
    sums = sums.agg(
        *[
            expr(f"sum(CAST({name} AS DECIMAL(28))) DIV sum(copies)").alias(name)
            for name in _METRICS
        ]
    )
    results = {name: col(name) for name in ("n_tokens", "n_known")}
    results |= {
        name: col(name) / _FIXED_POINT_SCALE for name in ("base_score", "score")
    }
    return unnest_columns(
        lookup_join(nest_columns(documents, *join_keys), sums, _JOIN_KEY_COLUMNS),
        results,
    )


def _route_payloads_to_shards(
    texts: DataFrame,
    model: Broadcast[LanguageModel],
    build_fn: Callable,
    reroute_fn: Callable,
    schema: str,
) -> DataFrame:
    """Build payloads with ``build_fn``, then repartition them with ``reroute_fn`` until each targets one shard."""
    first_span, *remaining_spans = model.value.sharding.spans
    payloads = map_batches(
        _with_rare_words(texts, model), partial(build_fn, model, first_span), schema
    )
    for span in remaining_spans:
        payloads = map_batches(
            _rebalance_payloads(payloads), partial(reroute_fn, model, span), schema
        )
    return payloads


def _rebalance_payloads(parcels: DataFrame) -> DataFrame:
    """Partition and sort payloads by destination. Spark splits skewed partitions across several tasks."""
    return parcels.hint("rebalance", "shard").sortWithinPartitions("shard")


def _iter_payload_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rebalanced payloads a few megabytes at a time, as a destination followed by one list per other column."""
    for batch in batches:
        for chunk in iter_block_slices(batch["trigrams"], _PAYLOAD_BATCH_BYTES):
            rows = zip(*[column.to_pylist() for column in batch[chunk].columns])
            for shard, payloads in groupby(rows, lambda row: row[0]):
                _, *columns = map(list, zip(*payloads))
                yield shard, *columns


def _with_rare_words(texts: DataFrame, model: Broadcast[LanguageModel]) -> DataFrame:
    """If the model has rare words, add each text's lookup rows as ``rare``. Duplicate texts share one lookup result."""
    rare = model.value.vocabulary.rare
    if not rare:
        return texts
    keyed_texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    lookup_keys = map_batches(
        keyed_texts.select("digest", "text"),
        partial(_extract_rare_words, model),
        "digest binary, hash long",
    )
    matched_words = lookup_join(
        lookup_keys, texts.sparkSession.read.parquet(rare.path), ["hash"]
    )
    words_by_digest = matched_words.groupBy("digest").agg(
        collect_set(struct("hash", "id")).alias("rare")
    )
    return lookup_join(keyed_texts, settle(words_by_digest), ["digest"], "left").drop(
        "digest"
    )


def _extract_rare_words(
    model: Broadcast[LanguageModel], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        tokens = _TokenHashes(block["text"].to_pylist())
        positions = np.flatnonzero(model.value.vocabulary.find(tokens.hashes)[0] == 0)
        digests = block["digest"].take(
            np.searchsorted(tokens.first, positions, "right") - 1
        )
        lookup_keys = pa.table({"digest": digests, "hash": tokens.hashes[positions]})
        yield from lookup_keys.group_by(
            ["digest", "hash"], use_threads=False
        ).aggregate([]).to_batches()


class _TokenHashes:
    """Token hashes for a batch of texts. Each text has at least an end token."""

    def __init__(self, texts: Sequence[bytes]):
        words = Words(texts, LOWER_CASE)
        self.hashes = np.insert(
            words.hashes.view(np.int64), words.first[1:], _END_TOKEN_HASH
        )
        self.first = offsets(words.counts + 1)

    def earlier(self, values: np.ndarray, lag: int) -> np.ndarray:
        """Shift values by ``lag`` tokens within each text, padding the start with the end token's value."""
        shifted = np.roll(values, lag)
        for step in range(lag):
            shifted[np.minimum(self.first[:-1] + step, self.first[1:] - 1)] = values[-1]
        return shifted

    def trigrams(
        self, model: LanguageModel, block: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's shard, its trigram ids (three rows, for lags 2, 1 and 0) and its unigram count."""
        ids, counts = model.vocabulary.find(
            self.hashes, block["rare"].flatten() if model.vocabulary.rare else None
        )
        trigrams = np.stack([self.earlier(ids, 2), self.earlier(ids, 1), ids])
        return (
            model.sharding.shards(trigrams[1], ids, self.earlier(counts, 1)),
            trigrams,
            counts,
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's token counts, pre-aggregated across blocks."""

    def merge_counts(
        partial_counts: list[tuple[np.ndarray, np.ndarray]],
    ) -> pa.RecordBatch:
        hashes, counts = map(np.concatenate, zip(*partial_counts))
        order = np.argsort(hashes)
        run_starts = np.flatnonzero(run_start_mask(hashes[order]))
        return pa.record_batch(
            {
                "hash": hashes[order[run_starts]],
                "count": np.add.reduceat(counts[order], run_starts),
            }
        )

    buffer = []
    for block in blocks(batches, "text"):
        tokens = _TokenHashes(block["text"].to_pylist())
        buffer.append(np.unique(tokens.hashes, return_counts=True))
        if sum(len(hashes) for hashes, _ in buffer) >= _COUNTS_AT_ONCE:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


def _write_vocabulary(counts: DataFrame, folder: str, common_words: int) -> Vocabulary:
    """Write the vocabulary. Words with equal counts are all common or all rare; the end token is always common."""
    is_end = col("hash") == _END_TOKEN_HASH
    histogram = counts.groupBy("count").agg(
        count_if(~is_end).alias("words"), count_if(is_end).alias("ends")
    )
    histogram = histogram.toArrow().sort_by([("count", "descending")])
    frequencies, n_words, n_ends = (column.to_numpy() for column in histogram.columns)
    is_rare = (np.cumsum(n_words) > common_words) & (n_words > 0)
    is_common = is_end | (col("count") > int(frequencies[is_rare].max(initial=0)))
    n_parts = (
        1
        << (int(n_words[~is_rare].sum() + n_ends.sum()) // _WORDS_PER_PART).bit_length()
    )

    def write_partition(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("hash")
        by_count = np.argsort(-rows["count"].to_numpy(), kind="stable")
        arrays = {
            "hashes": rows["hash"].to_numpy(),
            "ranks": np.argsort(by_count).astype(np.uint32),
            "counts": np.append(0, rows["count"].to_numpy()[by_count]),
        }
        write_arrays(f"{folder}/words-{rows['part'][0].as_py()}.arrow", arrays)
        return rows.select(["part"]).slice(0, 1).append_column("words", [[len(rows)]])

    common_counts = counts.filter(is_common).select(
        "hash", "count", pmod("hash", lit(n_parts)).alias("part")
    )
    part_stats = (
        settle(
            common_counts.groupBy("part").applyInArrow(
                write_partition, "part long, words long"
            )
        )
        .toArrow()
        .to_pydict()
    )
    id_bounds = (max(part_stats["words"], default=0) + 1) * n_parts + offsets(
        n_words[is_rare]
    )
    rare = None
    if is_rare.any():
        rare = RareWords(f"{folder}/rare-words", id_bounds[:-1], frequencies[is_rare])
        ranked = with_row_index(
            counts.filter(~is_common), [desc("count"), "hash"], "rank"
        )
        ranked.select(
            "hash", (col("rank").cast("long") + int(id_bounds[0])).alias("id")
        ).write.parquet(rare.path)
    n_tokens = int(frequencies @ (n_words + n_ends))
    n_distinct = int((n_words + n_ends).sum())
    return Vocabulary(
        folder,
        part_stats["part"],
        n_parts,
        n_tokens,
        n_distinct,
        4 if id_bounds[-1] <= 1 << 31 else 8,
        rare,
    )


def _build_training_payloads(
    model: Broadcast[LanguageModel], span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        shards, trigrams, _ = _TokenHashes(block["text"].to_pylist()).trigrams(
            model.value, block
        )
        yield _partition_trigram_counts(
            model.value, shards // span, trigrams, np.ones(len(shards), np.uint32)
        )


def _reroute_training_payloads(
    model: Broadcast[LanguageModel], span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge payloads and repartition them into narrower spans, in chunks that cannot overflow the 32-bit counts."""
    for _, payloads in _iter_payload_batches(batches):
        rows = _unpack_payloads(payloads, 4, model.value.vocabulary.id_bytes)
        while rows.size:
            chunk, rows = np.split(
                rows, [np.searchsorted(np.cumsum(rows[3]), 1 << 32)], axis=1
            )
            yield _partition_trigram_counts(
                model.value, model.value.shards_of(chunk) // span, chunk[:3], chunk[3]
            )


def _partition_trigram_counts(
    model: LanguageModel, targets: np.ndarray, trigrams: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Build one payload of pre-aggregated trigram counts per target."""
    _, order = sort_with_indices(
        (combine_hashes(targets, *trigrams) >> _SPARE_BITS).view(np.int64)
    )
    run_starts = np.flatnonzero(
        run_start_mask(targets.take(order), *trigrams.take(order, axis=1))
    )
    first_indices = order[run_starts]
    counts = np.add.reduceat(counts.take(order), run_starts)
    by_target, runs = _group_indices_by_label(
        targets[first_indices], model.sharding.n_shards
    )
    rows = [*trigrams.take(first_indices[by_target], axis=1), counts[by_target]]
    payloads = _pack_payloads(rows, [run for _, run in runs], model.vocabulary.id_bytes)
    return pa.record_batch(
        {"shard": [target for target, _ in runs], "trigrams": payloads}
    )


def _count_shard(model: LanguageModel, folder: str, rows: pa.Table) -> pa.Table:
    """Write a shard's merged counts and return its partial aggregates for the cross-shard totals.

    Payloads are merged incrementally, because those of a frequent bigram contain many duplicate trigrams.
    """
    shard = rows["shard"][0].as_py()
    payloads = rows["trigrams"]
    trigrams = np.zeros((4, 0), np.int64)
    id_bytes = model.vocabulary.id_bytes
    for chunk in iter_block_slices(payloads, _MERGE_BATCH_BYTES):
        shard_counts = TrigramCounts(
            *np.concatenate(
                [trigrams, _unpack_payloads(payloads[chunk].to_pylist(), 4, id_bytes)],
                axis=1,
            )
        )
        trigrams = shard_counts.distinct()
    (packed,) = _pack_payloads([*trigrams, trigrams[3] >> 32], [slice(None)], id_bytes)
    write_arrays(
        _counts_path(folder, shard), {"parcel": np.frombuffer(packed, np.uint8)}
    )

    words = shard_counts.words()
    pairs = shard_counts.pairs()
    is_split = model.sharding.is_split(model.vocabulary.counts(words.keys))
    words = words[is_split]
    pairs = pairs[is_split[shard_counts.pair_parents]]
    start_context = pairs[
        pairs.keys == encode_pair_keys(model.vocabulary.end, model.vocabulary.end)
    ]
    counters = [
        ("shard", shard, 1),
        *[("rare", index, count) for index, count in enumerate(shard_counts.rare())],
    ]
    for name, contexts in (("word", words), ("opening", start_context)):
        keys = contexts.keys.real.astype(np.int64)
        for field in ("totals", "followers"):
            counters += [
                (f"{name} {field}", *row) for row in zip(keys, getattr(contexts, field))
            ]
    stats_rows = [(*row, shard, None) for row in counters]

    # Each context pair is aggregated in the shard that stores the same two words as a bigram.
    first_word, second_word = pair_ids(pairs.keys)
    owner_shards = model.sharding.shards(
        first_word, second_word, model.vocabulary.counts(first_word)
    )
    order, runs = _group_indices_by_label(owner_shards, model.sharding.n_shards)
    packed = _pack_contexts(pairs[order], [run for _, run in runs])
    stats_rows += [
        ("pairs", owner_shard, 0, shard, payload)
        for (owner_shard, _), payload in zip(runs, packed)
    ]
    types = {
        "kind": pa.string(),
        "key": pa.int64(),
        "count": pa.int64(),
        "origin": pa.int64(),
        "pairs": pa.binary(),
    }
    return pa.table([list(column) for column in zip(*stats_rows)], pa.schema(types))


def _with_global_totals(model: LanguageModel, sums: pa.Table) -> LanguageModel:
    """Return the model with smoothing parameters from the aggregated shard statistics (two sums per split word)."""
    kinds, keys, counts = (column.to_numpy() for column in sums.sort_by("key").columns)

    def get_context_stats(name: str) -> ContextStats:
        is_total = kinds == f"{name} totals"
        return ContextStats(
            keys[is_total], counts[is_total], counts[kinds == f"{name} followers"]
        )

    smoothing = Smoothing(
        *estimate_discounts(counts[kinds == "rare"].tolist() or [0] * 4),
        get_context_stats("word"),
    )
    start_context = get_context_stats("opening")
    start_backoff = float(smoothing.prepaid(start_context, start_context.keys).sum())
    return replace(model, smoothing=smoothing, opening=start_backoff)


def _sum_split_pairs(rows: pa.Table) -> pa.Table:
    """Sum split pairs and emit the totals to each contributing shard and to the shard that stores them as bigrams."""
    payloads = rows["pairs"].to_pylist()
    partial_stats = _unpack_contexts(payloads)
    keys, inverse = np.unique(partial_stats.keys, return_inverse=True)
    merged_stats = ContextStats(
        keys,
        *[
            np.bincount(inverse, values).astype(np.int64)
            for values in (partial_stats.totals, partial_stats.followers)
        ],
    )
    bounds = offsets(
        [zstandard.frame_content_size(payload) // (4 * 8) for payload in payloads]
    ).tolist()
    results = [
        *_pack_contexts(merged_stats[inverse], map(slice, bounds, bounds[1:])),
        *_pack_contexts(merged_stats, [slice(None)]),
    ]
    return pa.table(
        {
            "shard": [*rows["origin"].to_pylist(), rows["key"][0].as_py()],
            "pairs": results,
        }
    )


def _write_shard(
    model: LanguageModel, folder: str, shard: int, parcels: Sequence[bytes]
) -> None:
    pairs = _unpack_contexts(parcels) if parcels else EMPTY_CONTEXT_STATS
    pairs = pairs[np.unique(pairs.keys, return_index=True)[1]]
    vocabulary = model.vocabulary
    packed_counts = memory_map_arrays(_counts_path(folder, shard))["parcel"].tobytes()
    *trigrams, low, high = _unpack_payloads([packed_counts], 5, vocabulary.id_bytes)
    arrays = build_trie(
        *trigrams,
        high << 32 | low,
        vocabulary.unigrams,
        model.smoothing,
        pairs,
        vocabulary.end,
    )
    write_arrays(_shard_path(model, shard), arrays)


def _build_query_payloads(
    model: Broadcast[LanguageModel], span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one payload per block and shard span, with the trigrams in order and the number from each document.

    Metrics that need no shard lookup are passed through as a precomputed result under a negative shard id.
    """
    for origin, block in enumerate(
        blocks(batches, "text"), TaskContext.get().partitionId() << 32
    ):
        tokens, (key, tag) = _TokenHashes(block["text"].to_pylist()), (
            block[name].to_numpy() for name in _JOIN_KEY_COLUMNS
        )
        shards, trigrams, counts = tokens.trigrams(model.value, block)
        doc_keys = np.stack([key >> 32, key, tag])
        sizes = np.diff(tokens.first)
        base_scores = np.add.reduceat(
            np.log10(model.value.vocabulary.smoothed(counts)), tokens.first[:-1]
        )
        n_known = np.add.reduceat(counts > 0, tokens.first[:-1], dtype=np.int64)
        ones = np.ones_like(sizes)
        start_backoff = round(model.value.opening * _FIXED_POINT_SCALE)
        values = np.concatenate(
            [
                start_backoff * ones,
                np.rint(base_scores * _FIXED_POINT_SCALE).astype(np.int64),
                sizes,
                n_known,
                ones,
            ]
        )
        result_rows = _build_result_rows(
            np.tile(doc_keys, len(_METRICS)),
            np.repeat(np.arange(len(_METRICS)), len(sizes)),
            values,
        )
        (result_payload,) = _pack_payloads(result_rows, [slice(None)])
        yield pa.record_batch(
            {
                "shard": [-1 - origin],
                "origin": [origin],
                "trigrams": [b""],
                "askers": [result_payload],
            }
        )
        yield _partition_queries(
            model.value, origin, shards // span, trigrams, doc_keys, sizes
        )


def _reroute_query_payloads(
    model: Broadcast[LanguageModel], span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Repartition payloads into narrower spans. Results are then aggregated by payload batch instead of by block."""
    for origin, payload_batch in enumerate(
        _iter_payload_batches(batches), TaskContext.get().partitionId() << 32
    ):
        shard, origins, payloads, doc_payloads = payload_batch
        if shard < 0:
            shards = [shard] * len(origins)
            yield pa.record_batch(
                {
                    "shard": shards,
                    "origin": origins,
                    "trigrams": payloads,
                    "askers": doc_payloads,
                }
            )
        else:
            trigrams = _unpack_payloads(payloads, 3, model.value.vocabulary.id_bytes)
            doc_metadata = _unpack_payloads(doc_payloads, 4)
            targets = model.value.shards_of(trigrams) // span
            yield _partition_queries(
                model.value,
                origin,
                targets,
                trigrams,
                doc_metadata[:3],
                doc_metadata[3],
            )


def _partition_queries(
    model: LanguageModel,
    origin: int,
    targets: np.ndarray,
    trigrams: np.ndarray,
    doc_keys: np.ndarray,
    sizes: np.ndarray,
) -> pa.RecordBatch:
    """Build one query payload per target. ``sizes`` counts the consecutive trigrams of each entry in ``doc_keys``."""
    order, runs = _group_indices_by_label(targets, model.sharding.n_shards)
    doc_indices = np.repeat(np.arange(len(sizes)), sizes).take(order)
    run_starts = np.flatnonzero(run_start_mask(doc_indices, targets.take(order)))
    bounds = np.searchsorted(
        run_starts, [*[run.start for _, run in runs], len(order)]
    ).tolist()
    doc_metadata = [
        *doc_keys.take(doc_indices[run_starts], axis=1),
        np.diff(run_starts, append=len(order)),
    ]
    return pa.record_batch(
        {
            "shard": [target for target, _ in runs],
            "origin": [origin] * len(runs),
            "trigrams": _pack_payloads(
                trigrams.take(order, axis=1),
                [run for _, run in runs],
                model.vocabulary.id_bytes,
            ),
            "askers": _pack_payloads(doc_metadata, map(slice, bounds, bounds[1:])),
        }
    )


def _score_query_payloads(
    model: Broadcast[LanguageModel], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the per-document partial scores for each query payload."""
    for shard, origins, trigrams, doc_payloads in _iter_payload_batches(batches):
        results = (
            doc_payloads
            if shard < 0
            else _query_shard(model.value, shard, trigrams, doc_payloads)
        )
        yield pa.record_batch({"origin": origins, "answers": results})


def _query_shard(
    model: LanguageModel, shard: int, parcels: Sequence[bytes], askers: Sequence[bytes]
) -> list[bytes]:
    trigrams = _unpack_payloads(parcels, 3, model.vocabulary.id_bytes)
    arrays = memory_map_arrays(_shard_path(model, shard))
    if _EMPTY_SHARD not in arrays:
        _, order = sort_with_indices(
            (trigrams[1] & 0xFFFF) << 24 | trigrams[0] & 0xFFFFFF
        )
        trie = TrigramTrie(arrays, model.smoothing)
        scores = np.empty(len(order))
        scores[order] = trie.score(
            *trigrams.take(order, axis=1), model.vocabulary.unigrams
        )
    else:
        scores = model.smoothing.word_backoffs(trigrams[1]) + np.log10(
            model.vocabulary.unigrams(trigrams[2])
        )
    *doc_keys, sizes = _unpack_payloads(askers, 4)
    sums = np.add.reduceat(
        np.rint(scores * _FIXED_POINT_SCALE).astype(np.int64), offsets(sizes)[:-1]
    )
    bounds = offsets(
        [zstandard.frame_content_size(payload) // (4 * 4) for payload in askers]
    ).tolist()
    return _pack_payloads(
        _build_result_rows(doc_keys, np.zeros_like(sums), sums),
        map(slice, bounds, bounds[1:]),
    )


def _build_result_rows(
    doc_keys: Sequence[np.ndarray], metric_indices: np.ndarray, values: np.ndarray
) -> list[np.ndarray]:
    """Return rows for the document key (high and low 32 bits), tag, ``_METRICS`` index and value (high and low)."""
    return [*doc_keys, metric_indices, values >> 32, values]


def _added_up(parcels: pa.Table) -> pa.Table:
    """Sum one block's partial results by document and metric."""
    key_high, key_low, tag, metric_indices, high, low = _unpack_payloads(
        parcels["answers"].to_pylist(), 6
    )
    columns = [
        (high << 32 | low) * (metric_indices == index) for index in range(len(_METRICS))
    ]
    results = pa.table(
        [key_high << 32 | key_low, tag.astype(np.int32), *columns],
        [*_JOIN_KEY_COLUMNS, *_METRICS],
    )
    sums = results.group_by(_JOIN_KEY_COLUMNS, use_threads=False).aggregate(
        [(name, "sum") for name in _METRICS]
    )
    return sums.rename_columns({f"{name}_sum": name for name in _METRICS})


def _shard_path(model: LanguageModel, shard: int) -> str:
    return f"{model.vocabulary.folder}/trigrams-{shard}.arrow"


def _counts_path(folder: str, shard: int) -> str:
    return f"{folder}/counts-{shard}.arrow"


def _hash_to_range(hashes: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    """Map each hash to ``[0, count)``, using multiply-shift to avoid a division."""
    return (hashes & 0x7FFFFFFF) * counts >> 31


def _group_indices_by_label(
    labels: np.ndarray, count: int
) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """Return the stable sort order of labels in ``[0, count)``, and each distinct label with its slice of it."""
    labels = labels.astype(np.min_scalar_type(count))
    order = np.argsort(labels, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(labels.take(order)))
    bounds = [*run_starts.tolist(), len(order)]
    return order, list(
        zip(labels[order[run_starts]].tolist(), map(slice, bounds, bounds[1:]))
    )


def _pack_payloads(
    rows: Sequence[np.ndarray], runs: Iterable[slice], size: int = 4
) -> list[bytes]:
    """Compress the rows' low ``size`` bytes into one payload per run, byte-shuffled because high bytes are mostly 0."""
    planes = np.empty((len(rows), size, len(rows[0])), np.uint8)
    for index, row in enumerate(rows):
        planes[index] = row.astype(f"<u{size}").view(np.uint8).reshape(-1, size).T
    compressor = zstandard.ZstdCompressor(level=1)
    return [compressor.compress(planes[:, :, run].tobytes()) for run in runs]


def _unpack_payloads(
    parcels: Sequence[bytes], n_rows: int, size: int = 4
) -> np.ndarray:
    """Decompress the payloads and concatenate their corresponding rows."""
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = [
        np.frombuffer(decompress(payload), np.uint8).reshape(n_rows, size, -1)
        for payload in parcels
    ]
    planes = np.concatenate(chunks, axis=2)
    value_bytes = np.empty((n_rows, planes.shape[2], size), np.uint8)
    for byte in range(size):
        value_bytes[:, :, byte] = planes[:, byte]
    return value_bytes.view(f"<u{size}")[:, :, 0].astype(np.int64)


def _pack_contexts(pairs: ContextStats, runs: Iterable[slice]) -> list[bytes]:
    return _pack_payloads(
        [*pair_ids(pairs.keys), pairs.totals, pairs.followers], runs, 8
    )


def _unpack_contexts(parcels: Sequence[bytes]) -> ContextStats:
    first_word, second_word, totals, followers = _unpack_payloads(parcels, 4, 8)
    return ContextStats(encode_pair_keys(first_word, second_word), totals, followers)
