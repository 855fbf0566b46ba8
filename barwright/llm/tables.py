"""Corpus table definitions and helpers for selecting classifier training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.session import broadcast_cells, checkpoint
from barwright.sources.raw import Source

DOCUMENTS = Source(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)
LABELS = Source("labels", "doc_id BIGINT, quality INT, toxic INT")
BENCHMARK = Source("benchmark", "item_id BIGINT, text STRING")
PAGES = Source("pages", "page_id BIGINT, url STRING, html STRING")

MAX_TRAINING_ROWS = 50_000


def held_out() -> Column:
    """Return whether a row is in the 25% of ids held out for classifier evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the rows of ``labels`` outside the holdout set."""
    return labels.filter(~held_out()).select("doc_id", F.col(label_col).alias("label"))


def filter_by_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``doc_ids``, which can be any size.

    Counts the ids and broadcasts them if they fit, which avoids shuffling the texts.
    """
    ids = checkpoint(doc_ids.select("doc_id").distinct())
    can_broadcast = ids.count() <= broadcast_cells(docs.sparkSession)
    return docs.join(
        ids.hint("broadcast" if can_broadcast else "shuffle_hash"),
        "doc_id",
        "left_semi",
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` hash-sampled labelled ids.

    Null ids and labels other than 0 and 1 are ignored; an id with both labels counts as 1. The
    limit makes it safe to broadcast the labels, which avoids shuffling the texts.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    sample_key = F.pmod(F.xxhash64("doc_id"), 2**40) / 2**40
    # Downsample first so that the input to the final top-N stays close to the limit.
    fraction = (2 * max_rows + 100) / max(valid_labels.count(), 1)
    candidates = (
        valid_labels.filter(sample_key < fraction)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = checkpoint(
        candidates.orderBy(sample_key, "doc_id").limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
