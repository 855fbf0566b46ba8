"""Test WARC parsing and revisit record resolution. All records are synthetic."""

import datetime as dt
import gzip
import random

from pyspark.sql import functions as F

from barwright.llm import urls
from barwright.llm.revisits import resolve_revisits
from barwright.llm.warc import parse_records, read_records
from tests.llm.corpus import table

URL = "http://example.org/page"


def make_warc_record(
    record_id, kind, offset_seconds, status, *headers, url=URL, body=b"", extra=()
):
    block = "\r\n".join([f"HTTP/1.1 {status}", *headers, "", ""]).encode() + body
    date = offset_seconds is not None and dt.datetime(2025, 1, 1) + dt.timedelta(
        seconds=offset_seconds
    )
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        record_id and f"WARC-Record-ID: {record_id}",
        date and f"WARC-Date: {date.isoformat()}Z",
        url and f"WARC-Target-URI: {url}",
        *extra,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*filter(None, lines), "", ""]).encode() + block + b"\r\n\r\n"


def make_response_record(record_id, offset_seconds, *headers, **kwargs):
    return make_warc_record(
        record_id,
        "response",
        offset_seconds,
        200,
        *headers,
        **{"body": record_id.encode(), **kwargs},
    )


def make_revisit_record(record_id, offset_seconds, *headers, **kwargs):
    return make_warc_record(
        record_id, "revisit", offset_seconds, "304 Not Modified", *headers, **kwargs
    )


def parse_test_records(spark, records):
    return parse_records(
        table(spark, "record BINARY", [(record,) for record in records])
    )


def resolve_test_records(spark, records):
    return {
        row.record_id: row
        for row in resolve_revisits(parse_test_records(spark, records)).collect()
    }


def test_splits_files_by_content_length_and_flags_truncated_records(spark, tmp_path):
    body = bytes(range(256)) + b"\r\n\r\n" + make_response_record("inner", 0)
    folded_header_record = make_response_record(
        "a", 0, "ETag:\r\n  folded", body=body, url="<http://é.org/>"
    )
    records = [folded_header_record, make_revisit_record("b", 1)]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "cut.warc").write_bytes(b"".join(records)[:-10])
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(map(gzip.compress, records))[:-30])

    rows = parse_records(read_records(spark, str(tmp_path))).collect()
    assert (
        sorted(str(row.record_id) for row in rows)
        == ["None"] * 2 + ["a"] * 4 + ["b"] * 2
    )
    for row in (row for row in rows if row.record_id == "a"):
        assert (row.type, row.url, row.status) == ("response", "http://é.org/", 200)
        assert (row.headers, row.payload) == ([("ETag", "folded")], body)


def test_canonicalizes_urls(spark):
    cases = {
        "HTTP://Example.ORG:80?b=2&utm_source=x&a=1#top": "http://example.org/?a=1&b=2",
        "https://example.org:443/A/?": "https://example.org/A/",
        "https://example.org:80/": "https://example.org:80/",
        "dns:example.org": "dns:example.org",
        None: None,
    }
    urls_df = table(spark, "url STRING", [(url,) for url in cases])
    assert (
        dict(urls_df.select("url", urls.canonicalize_url(F.col("url"))).collect())
        == cases
    )


def test_resolves_to_latest_preceding_complete_response(spark):
    results = resolve_test_records(
        spark,
        [
            make_revisit_record("early", 0),
            make_response_record("old", 1),
            make_response_record("tie 1", 2),
            make_response_record("tie 2", 2),
            make_revisit_record("same instant", 2),
            make_response_record("partial", 3, extra=["WARC-Truncated: length"]),
            make_warc_record("error", "response", 4, 500),
            make_response_record("elsewhere", 5, url=f"{URL}2"),
            make_revisit_record("respelled", 6, url="HTTP://EXAMPLE.org:80/page#top"),
            make_warc_record("identical", "revisit", 7, 200),
            make_response_record("later", 8),
        ],
    )
    assert {
        record_id: (row.outcome, row.payload) for record_id, row in results.items()
    } == {
        "early": ("no_response", None),
        "same instant": ("resolved", b"old"),
        "respelled": ("resolved", b"tie 2"),
    }


def test_cache_validators_determine_outcome(spark):
    etag = 'ETag: "1"'
    last_modified = "Last-Modified: Monday"
    digest = "WARC-Payload-Digest: sha1:A"
    results = resolve_test_records(
        spark,
        [
            make_response_record("older", 0, 'ETag: "0"'),
            make_response_record("stored", 1, etag, last_modified, extra=[digest]),
            make_revisit_record(
                "resolved by a weak tag", 2, 'etag: W/"1"', "Last-Modified: Friday"
            ),
            make_revisit_record("resolved by time", 2, last_modified),
            make_revisit_record("mismatch in tags", 2, 'ETag: "0"', last_modified),
            make_revisit_record("mismatch in times", 2, "Last-Modified: Friday"),
            make_revisit_record("mismatch in digests", 2, etag, extra=[f"{digest}B"]),
            make_response_record("bare", 3),
            make_revisit_record("unverified", 4, etag),
        ],
    )
    assert len(results) == 6
    for record_id, row in results.items():
        assert row.outcome == record_id.split()[0]
        assert (row.status, row.payload) == (
            (200, b"stored") if "by" in record_id else (304, None)
        )


def test_merges_only_allowed_headers(spark):
    stored_headers = (
        "Content-Type: text/html",
        "Vary: a",
        "vary: b",
        "Content-Length: 6",
        "Expires: 0",
    )
    revisit_headers = (
        "VARY: c",
        "Content-Length: 0",
        "Content-Type: x",
        "Connection: close",
        "Age: 5",
    )
    row = resolve_test_records(
        spark,
        [
            make_response_record("stored", 0, *stored_headers),
            make_revisit_record("fresh", 1, *revisit_headers),
        ],
    )["fresh"]
    assert [f"{header.name}: {header.value}" for header in row.headers] == [
        "Content-Type: text/html",
        "Content-Length: 6",
        "Expires: 0",
        "VARY: c",
        "Age: 5",
    ]


def test_resolves_skewed_url_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    records = []
    latest_payloads = {}
    expected = {}
    for second in range(3000):
        url = rng.choice([f"{URL}50", f"{URL}50", f"{URL}{rng.randrange(100)}"])
        if rng.random() < (0.002 if url == f"{URL}50" else 0.3):
            latest_payloads[url] = str(second).encode()
            records.append(make_response_record(str(second), second, url=url))
        else:
            expected[str(second)] = latest_payloads.get(url)
            records.append(make_revisit_record(str(second), second, url=url))
    rng.shuffle(records)
    assert {
        record_id: row.payload
        for record_id, row in resolve_test_records(spark, records).items()
    } == expected


def test_handles_edge_case_records(spark):
    large_payload = b"x" * 5_000_000
    records = [
        *[
            make_response_record("stored", 0, body=large_payload),
            make_revisit_record("twice", 1),
        ]
        * 2,
        make_revisit_record(None, 1),
        make_revisit_record("undated", None),
        make_response_record("homeless", 0, url=None),
        make_revisit_record("lost", 1, url=None),
        make_response_record("", 2),
        make_revisit_record("empty", 3),
        b"WARC/1.1\r\nWARC-Date: never\r\nContent-Length: many\r\n\r\nHTTP/1.1",
        b"\xff\xfe",
        b"",
        None,
    ]
    conflicting_cols = (
        f"1 AS {name}" for name in ("version", "source", "outcome", "canonical_url")
    )
    rows = resolve_revisits(
        parse_test_records(spark, records).selectExpr("*", *conflicting_cols)
    ).collect()
    assert sorted((str(row.record_id), row.payload) for row in rows) == [
        ("None", large_payload),
        ("empty", b""),
        ("lost", None),
        *[("twice", large_payload)] * 2,
        ("undated", None),
    ]
    assert not resolve_test_records(spark, [])
