"""Corpus pipeline: toxicity filter, line and near deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and transforms ``docs``; ``sf_dir`` is the directory of
the other input tables. All stages except the last preserve their input columns, including extra
ones, and treat null text as an empty string. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm import bpe
from barwright.llm.decontamination import drop_contaminated
from barwright.llm.jobs import load_production_vocabulary
from barwright.llm.line_dedup import drop_duplicate_lines
from barwright.llm.simhash import drop_near_duplicates
from barwright.llm.tables import BENCHMARK, DOCUMENTS, LABELS, get_training_labels
from barwright.llm.toxicity import fit_toxicity_model
from barwright.session import resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on these documents' labels and drop the documents it flags.

    Duplicates are either all kept or all dropped.
    """
    labels = get_training_labels(LABELS.read(spark, sf_dir), "toxic")
    return fit_toxicity_model(docs, labels).drop_toxic(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and recompute ``n_chars``. Emptied documents are kept."""
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ``doc_id``.

    Texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, ``n_tokens`` and SHA-256 of the decoded text."""
    vocabulary = load_production_vocabulary()
    return bpe.encode(docs, vocabulary).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    Outputs are written to ``output_dir``, which must not already contain them. By default, a new
    shared directory is used.
    """
    output_path = resolve_output_folder(spark, output_dir)
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_path}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_path}/{name}")
    return docs
