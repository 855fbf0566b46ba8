"""Turn "304 Not Modified" revisit records back into the full responses that they stand for.

A revisit is joined, as of its date, to the latest earlier full response for its canonical URL. It
is resolved if their validators agree, and then refreshes that response's headers as a cache would
(RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm import urls
from barwright.llm.expressions import let
from barwright.llm.rows import get_shuffle_partitions
from barwright.llm.warc import get_header
from barwright.operators.joins import prepare_lookup_table
from barwright.operators.ordering import forward_fill
from barwright.session import checkpoint

# Headers a 304 may update. Headers describing the stored payload or the connection are excluded.
PERMITTED_HEADERS = (
    "Age",
    "Cache-Control",
    "Content-Location",
    "Date",
    "ETag",
    "Expires",
    "Last-Modified",
    "Vary",
)

_FIELDS = ("record_id", "url", "date", "status", "payload_digest", "headers")


def resolve_revisits(
    records: DataFrame, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, the output of ``parse_records``.

    A not-modified revisit has the server-not-modified profile or status 304. A full response has
    status 200 and is not truncated. The output contains only the revisit's ``record_id``, ``url``,
    ``canonical_url`` and ``date``, the response's ``source_id`` and ``source_date``, and:

    - ``outcome``: ``resolved``; ``mismatch`` if the ETags (falling back to Last-Modified) or the
      payload digests differ; ``unverified`` if the revisit only has validators that the response
      lacks; ``no_response`` if there is no earlier full response.
    - ``status``, ``headers`` and ``payload``: taken from the updated response if resolved;
      otherwise the revisit's own status and headers, with a null payload.

    Records with a null URL or date never match, and the response must be strictly earlier than the
    revisit. Ties on response date go to the largest ``record_id``. Duplicate responses count once;
    duplicate revisits each produce a row. Null headers are treated as empty.
    """
    record_type = F.col("type")
    status = F.col("status")
    is_not_modified = F.col("profile").endswith("/server-not-modified") | (
        status == 304
    )
    is_revisit = F.coalesce((record_type == "revisit") & is_not_modified, F.lit(False))
    is_full_response = (
        (record_type == "response") & (status == 200) & F.col("truncated").isNull()
    )
    # The hash distinguishes responses that share an id and a date.
    version = F.struct("date", "record_id", F.xxhash64(*_FIELDS).alias("digest"))

    # Sort only these narrow rows. Payloads are shuffled once, for the final join.
    events = checkpoint(
        records.filter(is_revisit | is_full_response).select(
            *_FIELDS,
            urls.canonicalize_url(F.col("url")).alias("canonical_url"),
            F.when(~is_revisit, version).alias("version"),
        )
    )
    matched = checkpoint(
        _as_of_join_responses(events).withColumn(
            "outcome", _resolution_status(F.col("source"))
        )
    )
    is_resolved = F.col("outcome") == "resolved"
    resolved = matched.filter(is_resolved).withColumn(
        "version", F.col("source.version")
    )
    payloads = records.filter(is_full_response).select(
        version.alias("version"), "payload"
    )
    with_payloads = _join_payloads(resolved, payloads).drop("version")

    revisits = with_payloads.unionByName(
        matched.filter(~is_resolved), allowMissingColumns=True
    )
    merged_headers = merge_headers(
        F.col("source.headers"), F.col("headers"), permitted_headers
    )
    return revisits.select(
        "record_id",
        "url",
        "canonical_url",
        "date",
        F.col("source.version.record_id").alias("source_id"),
        F.col("source.version.date").alias("source_date"),
        "outcome",
        F.when(is_resolved, 200).otherwise(status).alias("status"),
        F.when(is_resolved, merged_headers)
        .otherwise(F.col("headers"))
        .alias("headers"),
        "payload",
    )


def merge_headers(
    stored_headers: Column, new_headers: Column, permitted_headers: Sequence[str]
) -> Column:
    """Append the permitted new headers to the stored ones, replacing any with the same name."""
    permitted_names = [name.lower() for name in permitted_headers]

    def merge(updates: Column) -> Column:
        def is_replaced(old: Column) -> Column:
            return F.exists(
                updates, lambda new: F.lower(new["name"]) == F.lower(old["name"])
            )

        return F.concat(
            F.filter(F.coalesce(stored_headers, F.array()), lambda h: ~is_replaced(h)),
            updates,
        )

    permitted_updates = F.filter(
        F.coalesce(new_headers, F.array()),
        lambda h: F.lower(h["name"]).isin(permitted_names),
    )
    return let(permitted_updates, merge)


def _as_of_join_responses(events: DataFrame) -> DataFrame:
    """Return the revisits, each with its latest earlier response in the ``source`` struct."""
    is_response = F.col("version").isNotNull()
    source = F.when(is_response, F.struct("version", "payload_digest", "headers"))
    has_join_keys = F.col("canonical_url").isNotNull() & F.col("date").isNotNull()
    # Nulls sort first, so a revisit precedes any responses with the same timestamp.
    order_by = ["date", "version", "record_id"]
    timeline = events.filter(has_join_keys).withColumn("source", source)
    joined = forward_fill(timeline, ["canonical_url"], order_by, "source")
    all_events = joined.unionByName(
        events.filter(~has_join_keys), allowMissingColumns=True
    )
    return all_events.filter(~is_response).drop("version")


def _join_payloads(revisits: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join payloads on ``version``, salting hot keys to spread them across partitions."""
    rows_per_salt = max(revisits.count() // (2 * get_shuffle_partitions(revisits)), 100)
    salt_counts = revisits.groupBy("version").agg(
        F.ceil(F.count("*") / rows_per_salt).alias("copies")
    )
    hot_keys = prepare_lookup_table(salt_counts.filter("copies > 1"))
    num_salts = F.coalesce("copies", F.lit(1))
    join_keys = ["version", "copy"]

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, "version", "left").select(
            *df.columns, salt.alias("copy")
        )

    salted = with_salt(revisits, F.pmod(F.xxhash64("record_id", "date"), num_salts))
    replicated = with_salt(payloads, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    deduplicated = (
        replicated.repartition(*join_keys)
        .groupBy(join_keys)
        .agg(F.max("payload").alias("payload"))
    )
    return salted.join(deduplicated, join_keys, "left").drop("copy")


def _resolution_status(source: Column) -> Column:
    def get_validators(headers: Column, digest: Column) -> list[Column]:
        # A conditional GET uses weak ETag comparison.
        etag = F.regexp_replace(get_header(headers, "ETag"), "^W/", "")
        return [etag, get_header(headers, "Last-Modified"), F.lower(digest)]

    revisit_validators = get_validators(F.col("headers"), F.col("payload_digest"))
    source_validators = get_validators(source["headers"], source["payload_digest"])
    same_etag, same_last_modified, same_digest = (
        new == old for new, old in zip(revisit_validators, source_validators)
    )
    validators_match = F.least(F.coalesce(same_etag, same_last_modified), same_digest)
    return (
        F.when(source.isNull(), "no_response")
        .when(~validators_match, "mismatch")
        .when(validators_match | F.coalesce(*revisit_validators).isNull(), "resolved")
        .otherwise("unverified")
    )
