"""Pipeline that cleans a raw corpus and packs it into training sequences.

Each stage takes the previous stage's output and the dataset directory, from which it reads any other tables.
Every stage except the last preserves the input columns. ``run`` materializes each stage's output as Parquet
in the shared directory before the next stage reads it, so losing an executor never recomputes a completed stage.

Null and empty texts are treated as documents with no words, and near-deduplication keeps one of them.
It also keeps one row from each set of duplicate rows. Extra columns pass through unchanged regardless of name,
except that ``n_chars`` is updated when a text is shortened. Long texts are never truncated, and ties are broken
by the smallest document id. An empty corpus produces no sequences.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from reviewtide.llm.decontamination import find_contamination
from reviewtide.llm.documents import unnest_columns, nest_columns
from reviewtide.llm.jobs import MAX_PADDING, SEQUENCE_LIMITS, read_corpus_table
from reviewtide.llm.packing import pack_examples
from reviewtide.llm.simhash import drop_near_duplicates
from reviewtide.llm.substrings import remove_repeated_passages
from reviewtide.llm.tasks import settle
from reviewtide.llm.toxicity import score_toxicity, train_toxicity
from reviewtide.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the dataset's labels and drop the documents it classifies as toxic.

    A long text is scored by its most toxic passage, and a score of exactly 0.5 is toxic. Null and empty texts carry
    no toxicity signal. Duplicate rows are kept or dropped together. Empty input produces empty output.
    """
    model = train_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    scored_df = score_toxicity(nest_columns(docs, col("text")), model)
    return unnest_columns(scored_df.filter(col("predicted") == 0), {})


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose SimHash fingerprints are within a Hamming distance of 3.

    Keeps the first document per group, ordered by id (nulls last) and then text hash. Null and empty texts form one
    group. Long texts are not truncated, and duplicate rows are reduced to one. Empty input produces empty output.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 20 or more words, and drop documents that become empty.

    Occurrences are ordered by id (nulls last) and then by position in the full text. Null, empty and short texts are
    unchanged. Duplicate rows count as one document and are edited identically. Empty input produces empty output.
    """
    cleaned_df = remove_repeated_passages(
        nest_columns(docs, col("doc_id"), col("text")), window_words=20
    )
    has_removals = col("n_removed") > 0
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = when(has_removals, length).otherwise(
            col("row.n_chars")
        )
    return unnest_columns(
        cleaned_df.filter(~has_removals | (col("n_removed") < col("n_words"))),
        updated_columns,
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps benchmark passages.

    Null and empty texts are kept, and an empty benchmark drops nothing. Long texts are searched in full. Duplicate
    rows are kept or dropped together. Empty input produces empty output.
    """
    flagged_df = find_contamination(
        nest_columns(docs, col("text")), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return unnest_columns(flagged_df.filter(~col("contaminated")), {})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per chunk with its token ids and their checksum.

    A null or empty text yields only the end token, and a long text is split into as many chunks as needed. Duplicate
    rows are packed separately, and extra columns are dropped. Empty input produces empty output.
    """
    return pack_examples(docs, SEQUENCE_LIMITS, max_padding=MAX_PADDING).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's ``documents`` table and return the training sequence chunks."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="new folder for the pieces of the sequences, as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
