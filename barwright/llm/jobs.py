"""Corpus jobs. Each applies one operator with production settings to a directory of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.errors import MissingDataError
from barwright.llm import bpe, toxicity
from barwright.llm.decontamination import MatchConfig, measure_contamination
from barwright.llm.expressions import text_or_empty
from barwright.llm.licenses import scan_licenses
from barwright.llm.line_dedup import dedup_lines
from barwright.llm.quality_rules import (
    STATISTIC_COLUMNS,
    apply_quality_rules,
    fit_likelihood_ratio,
)
from barwright.llm.simhash import SimHashConfig, find_near_duplicates
from barwright.llm.site_quality import score_quality
from barwright.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    MAX_TRAINING_ROWS,
    PAGES,
    held_out,
    get_training_labels,
    filter_by_ids,
)
from barwright.llm.text_quality import fit_quality_classifier
from barwright.llm.url_filter import ALLOW, BLOCK, filter_urls, build_rule_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document and report how they differ from their templates."""
    scanned_df = scan_licenses(DOCUMENTS.read(spark, data_dir))
    return scanned_df.select("doc_id", "licenses", "terms", "findings")


def byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded text."""
    vocabulary = load_production_vocabulary(tokenizer_dir)
    token_ids = F.col("ids")
    return bpe.encode(DOCUMENTS.read(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        _sha256(bpe.pack_token_ids(token_ids, vocabulary)).alias("ids_sha256"),
        _sha256(bpe.decode(token_ids, vocabulary)).alias("decoded_sha256"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Score every document for toxicity, excluding the holdout set from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    labels = get_training_labels(LABELS.read(spark, data_dir), "toxic")
    scored_df = toxicity.fit_toxicity_model(docs, labels, max_training_rows).score(docs)
    return scored_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("mentions").alias("n_mentions"),
    )


def simhash_components(
    spark: SparkSession, data_dir: str, max_distance: int = 3
) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    components_df = find_near_duplicates(
        DOCUMENTS.read(spark, data_dir), SimHashConfig(max_distance=max_distance)
    )
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return components_df.select(
        "doc_id", fingerprint.alias("fingerprint"), "component_id"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Score each document's quality from its text, its source and that source's language section.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs = DOCUMENTS.read(spark, data_dir)
    labels = get_training_labels(LABELS.read(spark, data_dir), "quality")
    classifier = fit_quality_classifier(docs, labels, max_training_rows)
    scored_df = score_quality(
        docs, classifier, host=F.col("source"), path=F.col("lang")
    )
    return scored_df.withColumn("held_out", held_out())


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and return line counts and a hash of the retained text."""
    deduped_df = dedup_lines(DOCUMENTS.read(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256(text_or_empty()).alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that pass the base rules and resemble those labelled as high quality."""
    docs = DOCUMENTS.read(spark, data_dir)
    positive_labels = get_training_labels(
        LABELS.read(spark, data_dir), "quality"
    ).filter("label = 1")
    model = fit_likelihood_ratio(docs, trusted=filter_by_ids(docs, positive_labels))
    scored_df = apply_quality_rules(docs, model)
    return scored_df.select(
        "doc_id", *STATISTIC_COLUMNS, "base_failed", "kept", "log_ratio"
    )


def decontamination(
    spark: SparkSession, data_dir: str, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    docs = DOCUMENTS.read(spark, data_dir)
    benchmark = BENCHMARK.read(spark, data_dir)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("ARRAY<STRING>")), ","
    )
    return measure_contamination(docs, benchmark, matching).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(item_ids_csv).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest crawl policy rule that matches its URL."""
    verdicts_df = filter_urls(
        PAGES.read(spark, data_dir), build_rule_table(spark, URL_RULES)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def load_production_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR", "")
    path = os.path.join(vocab_dir, RANK_FILE)
    if not os.path.isfile(path):
        raise MissingDataError(
            f"Set TOKENIZER_DIR to the folder that holds {RANK_FILE}."
        )
    return bpe.load_vocabulary(path)


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)
