"""Test that BPE encoding matches tiktoken and that decoding is lossless."""

import base64
import os
import random

import pytest
from pyspark.sql import functions as F

from barwright.errors import BarwrightError, MissingDataError
from barwright.llm import bpe
from barwright.llm.jobs import load_production_vocabulary
from tests.llm import naive
from tests.llm.corpus import (
    check_and_collect_annotations,
    make_documents,
    generate_text,
)

TEXTS = [
    "I'm sure they've 12345 naïve cafés, don't you?  I'LL see.\r\n\r\n\tEnd  ",
    "日本語のテキストと中文，한국어 \U0001f468‍\U0001f469‍\U0001f467 привет",
    "no break em\u0085next\x1c\x1f\x00 ﻿<|endoftext|> ½² é",
    " ".join(
        char * length for char in "a=0é" for length in (2, 3, 5, 63, 64, 65, 129, 1001)
    ),
    "".join(random.Random(1).choices("ACGT", k=3000)),
    "".join(random.Random(2).choices("abcdefghijklmnopqrstuvwxyz", k=2000)),
    "the" * 500 + " " * 300 + "\n" * 99,
    generate_text(1, 2000),
]


@pytest.mark.parametrize("shared_words", [0, 20, bpe.MAX_CACHED_WORDS])
def test_matches_tiktoken_and_round_trips_for_any_cache_size(
    spark, setting, shared_words
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    vocabulary = load_production_vocabulary()
    encoded = bpe.encode(
        make_documents(spark, TEXTS).coalesce(2), vocabulary, shared_words
    )
    rows = encoded.select(
        "doc_id", "ids", bpe.decode(F.col("ids"), vocabulary)
    ).collect()
    reference_encode = naive.tokenizer().encode_ordinary
    assert sorted(rows) == [
        (i, reference_encode(text), text.encode()) for i, text in enumerate(TEXTS)
    ]


def assert_matches_tiktoken(spark, texts):
    rows = sorted(
        bpe.encode(make_documents(spark, texts), load_production_vocabulary()).collect()
    )
    assert [row.ids for row in rows] == naive.tokenizer().encode_ordinary_batch(texts)


def test_encodes_recent_unicode_letters_and_digits(spark):
    # Arabic, Vithkuqi and Han letters and a Tangsa digit from Unicode 14 and 15, a new emoji and an
    # unassigned code point. A contraction is one token after a letter or digit, two after a symbol.
    chars = "\u0870\U00010570\U00031350\U00016ac1\U0001fae0\U000e0fff"
    assert_matches_tiktoken(
        spark, [f"{char}'s a{char}'re 1{char}'ll ({char})." for char in chars]
    )


def test_encodes_very_long_words(spark):
    alphabets = (
        "abcdefghijklmnopqrstuvwxyz",
        "的一是不了人我在有他这中大来上国个到说们",
        "!#$%&()*+-/<=>",
    )
    words = [
        "".join(random.Random(3).choices(alphabet, k=60_000)) for alphabet in alphabets
    ]
    assert_matches_tiktoken(spark, words)


def test_encodes_with_alternate_rank_file(spark):
    filename = "byte_bpe_50k.tiktoken"
    vocabulary = bpe.load_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], filename)
    )
    rows = sorted(
        bpe.encode(make_documents(spark, TEXTS).coalesce(2), vocabulary).collect()
    )
    assert [row.ids for row in rows] == naive.tokenizer(filename).encode_ordinary_batch(
        TEXTS
    )


def test_decode_preserves_partial_utf8_and_replaces_unknown_ids(spark):
    vocabulary = load_production_vocabulary()
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    ids = F.array(F.lit(lead_byte_id), F.lit(10**6), F.lit(-1), F.lit(None))
    decoded = bpe.decode(ids, vocabulary)
    packed = bpe.pack_token_ids(F.lit([258, 0]), vocabulary)
    expected = (b"\xc3" + 3 * "�".encode(), bytes([2, 1, 0, 0, 0, 0, 0, 0]))
    assert spark.range(1, numPartitions=1).select(decoded, packed).first() == expected


def test_explain_output_omits_vocabulary(spark, capsys):
    vocabulary = load_production_vocabulary()
    round_trip = bpe.decode(
        bpe.encode_word(F.col("id").cast("string"), vocabulary), vocabulary
    )
    spark.range(1).select(round_trip.alias("decoded")).explain("formatted")
    assert len(capsys.readouterr().out) < len(vocabulary.pieces)


def test_handles_edge_case_rows_and_empty_input(odd, nothing):
    for row in check_and_collect_annotations(
        bpe.encode(odd.coalesce(2), load_production_vocabulary()), odd, ["ids"]
    ):
        assert naive.tokenizer().decode(row.ids) == (row.text or "")
    assert bpe.encode(nothing, load_production_vocabulary()).isEmpty()


def test_rejects_invalid_or_missing_rank_files(tmp_path):
    def write_and_load_merges(filename, pieces):
        lines = (
            f"{base64.b64encode(piece).decode()} {rank}"
            for rank, piece in enumerate(pieces)
        )
        (tmp_path / filename).write_text("\n".join(lines))
        return bpe.load_vocabulary(str(tmp_path / filename)).merges

    with pytest.raises(BarwrightError, match="all 256 bytes"):
        write_and_load_merges("short", [b"a"])
    with pytest.raises(BarwrightError, match="not a merge"):
        write_and_load_merges(
            "unreachable", [*(bytes([byte]) for byte in range(256)), b"abc"]
        )
    with pytest.raises(MissingDataError, match="TOKENIZER_DIR"):
        load_production_vocabulary(str(tmp_path))
