"""Jobs that apply the LLM data operators to a dataset, each with the signature ``(spark, data_dir)``.

A dataset is a directory with ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels.parquet``
(``doc_id``, ``quality``, ``toxic``), ``benchmark.parquet`` (``item_id``, ``text``), ``pages.parquet`` (``page_id``,
``url``, ``html``), ``embeddings.parquet`` (``vec_id``, ``embedding``) and ``conversations.parquet`` (``conv_id``,
``turn``, ``role``, ``text``). ``url_labels.parquet`` (``url``, ``blocked``) is optional. The jobs report on every row
and replace long texts with hashes so that runs can be compared.
Jobs that train on the documents hold out one fold for evaluation.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from reviewtide.functions.values import collection_literal
from reviewtide.llm.clustering import as_long, cluster_embeddings
from reviewtide.llm.conversations import build_instruction_examples
from reviewtide.llm.decontamination import find_contamination
from reviewtide.llm.divergence import audit_sources
from reviewtide.llm.documents import in_fold
from reviewtide.llm.html_text import extract_main_text
from reviewtide.llm.language_id import identify_languages, train_language_identifier
from reviewtide.llm.language_model import score_texts, train_language_model
from reviewtide.llm.packing import SequenceLimits, pack_examples
from reviewtide.llm.quality_classifier import score_quality, train_quality_classifier
from reviewtide.llm.quality_rules import (
    STYLE_RULES,
    apply_cascade,
    is_repetitive,
    is_too_short,
    plan_cascade,
)
from reviewtide.llm.simhash import near_duplicates
from reviewtide.llm.substrings import remove_repeated_passages
from reviewtide.llm.tasks import settle
from reviewtide.llm.toxicity import score_toxicity, train_toxicity
from reviewtide.llm.url_filter import (
    UrlRule,
    classify_urls,
    label_by_host_words,
    train_url_model,
    augment_with_host_variants,
)
from reviewtide.operators.joins import lookup_join
from reviewtide.sources.folders import Folder

DEFAULT_URL_RULES = (
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
)

# Plain text can be split anywhere, so fill any sequence that would otherwise be more than 1/128 padding.
SEQUENCE_LIMITS = SequenceLimits(tokens=1024, segments=128)
MAX_PADDING = 8

# Responses are usually longer than their prompts, so a separate loss token limit is needed to bound the logits.
INSTRUCTION_LIMITS = SequenceLimits(tokens=2048, segments=8, loss_tokens=1536)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify page URLs as allowed or blocked, training on ``url_labels`` if present, else on host keyword labels."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    if Folder(spark, f"{data_dir}/url_labels.parquet").exists():
        labelled_urls = read_corpus_table(spark, data_dir, "url_labels")
    else:
        labelled_urls = augment_with_host_variants(label_by_host_words(pages))
    predictions = classify_urls(
        pages, train_url_model(labelled_urls), DEFAULT_URL_RULES
    )
    return predictions.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under unigram and trigram models trained on nine of ten folds."""
    documents = _read_document_texts(spark, data_dir)
    held_out = in_fold(10, 0)
    model = train_language_model(documents.filter(~held_out))
    train_tokens = lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens")
    scored = score_texts(documents, model).withColumn("held_out", held_out)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id among its near duplicates."""
    duplicate_groups = near_duplicates(
        _read_document_texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    return duplicate_groups.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on labels from two of three folds."""
    documents = _read_document_texts(spark, data_dir)
    held_out = in_fold(3, 1)
    model = train_quality_classifier(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on labels from four of five folds."""
    documents = _read_document_texts(spark, data_dir)
    held_out = in_fold(5, 0)
    model = train_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, with a count and hash of the matching item ids."""
    contamination = find_contamination(
        _read_document_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = _sha256(array_join("item_ids", ",")).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes both the base rules on them and the rule cascade."""
    documents = _read_document_texts(spark, data_dir)
    cascade_results = apply_cascade(
        documents, plan_cascade(documents, STYLE_RULES), with_measures=True
    )
    base_failed = is_too_short(col("n_words")) | is_repetitive(
        col("n_words"), col("n_repeat_words")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return cascade_results.select(
        "doc_id",
        *metric_cols,
        base_failed.alias("base_failed"),
        (~base_failed & col("kept")).alias("kept"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each segment's position and token id checksum."""
    segments = pack_examples(
        _read_document_texts(spark, data_dir), SEQUENCE_LIMITS, max_padding=MAX_PADDING
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack prompt-response pairs for instruction tuning and return their positions. Pairs that fit are never split."""
    examples = settle(
        build_instruction_examples(read_corpus_table(spark, data_dir, "conversations"))
    )
    segments = pack_examples(examples, INSTRUCTION_LIMITS, prompt="prompt").withColumn(
        "ids_crc32", crc32("ids")
    )
    turn_segments = lookup_join(
        settle(segments.drop("ids")),
        examples.select("doc_id", "conv_id", "turn").distinct(),
        ["doc_id"],
    )
    segment_cols = ["start", "length", "loss_tokens", "doc_tokens"]
    return turn_segments.select(
        "conv_id", "turn", *segment_cols, "ids_crc32", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page's HTML."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and report each document's removed word count and a hash of its remaining text."""
    deduplicated = remove_repeated_passages(
        _read_document_texts(spark, data_dir), window_words=20
    )
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalised_text).alias("kept_sha256")
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid embedding to one of eight clusters, adding cluster and total inertia and a centroid hash."""
    clustering = cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"),
        clusters=8,
        dimensions=64,
        seed=3,
    )
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    return clustering.assignments.withColumns(
        {
            "cluster_inertia": get(
                collection_literal(
                    list(map(as_long, clustering.inertias)), "array<long>"
                ),
                "cluster",
            ),
            "inertia": lit(as_long(sum(clustering.inertias))).cast("long"),
            "centroid_sha256": get(
                collection_literal(digests, "array<string>"), "cluster"
            ),
        }
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise source divergence within each language and each source's 50 most overrepresented terms."""
    return audit_sources(
        read_corpus_table(spark, data_dir, "documents"), min_documents=30, top_terms=50
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    held_out = in_fold(4, 2)
    model = train_language_identifier(
        read_corpus_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = identify_languages(_read_document_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(text: Column) -> Column:
    return sha2(text.cast("binary"), 256)
