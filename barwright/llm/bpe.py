"""Byte-level byte-pair encoding (BPE) and decoding, with merges applied by Spark expressions.

Words repeat across a corpus, so the distinct frequent words are encoded once and broadcast. Rare
words are encoded in place with the same expression. Documents and token ids are never shuffled.
"""

from __future__ import annotations

import base64
import re
import sys
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.errors import BarwrightError
from barwright.llm.expressions import let, large_literal, hide_from_plan, text_or_empty
from barwright.session import checkpoint

# Standard byte-level BPE pre-tokenizer: letters, contractions, digits, symbols and whitespace.
# Letters are most common and tried first. Contractions start differently, so matches are the same.
SPLIT_PATTERN = (
    r""" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_CACHED_WORDS = 2**19
MAX_CACHED_WORD_BYTES = 48

# Spark map lookups are linear scans, so the rank map is split into this many small buckets.
_RANK_BUCKETS = 16_381
# With at least this many occurrences of the best pair, one bulk rewrite beats splicing each one.
_MANY = 16
_FIRST_STEPS = 32
# The merge loop is quadratic in word length, so longer words are split where possible.
_LONG_WORD_BYTES = 128
_WORDS_PER_BATCH = 2**19


@dataclass(frozen=True)
class Vocabulary:
    """The byte strings of all tokens in rank order; a token's rank is also its id.

    Letter and digit classes in ``pattern`` follow Python's or the JVM's Unicode version,
    whichever is newer.
    """

    pieces: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        """Mapping from each piece to its rank."""
        return {piece: rank for rank, piece in enumerate(self.pieces)}

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """Mapping from each mergeable pair of token ids to the merged token id."""
        ranks = self.ranks
        return {
            _find_merge_pair(piece, ranks): rank
            for piece, rank in ranks.items()
            if len(piece) > 1
        }

    @cached_property
    def neighbours(self) -> list[int]:
        """Bitset of 64-bit words; bit ``256 * a + b`` is set if byte b follows a in any token."""
        seen = np.zeros(256 * 256, bool)
        seen[[256 * a + b for piece in self.pieces for a, b in pairwise(piece)]] = True
        return np.packbits(seen, bitorder="little").view("<i8").tolist()


@cache
def load_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Load a vocabulary from a local rank file with one base64 piece and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    pieces = {int(rank): base64.b64decode(piece) for piece, rank in lines}
    single_bytes = {piece for piece in pieces.values() if len(piece) == 1}
    if sorted(pieces) != list(range(len(pieces))) or len(single_bytes) < 256:
        raise BarwrightError(
            f"{path} must hold all 256 bytes and leave no gap in its ranks."
        )
    return Vocabulary(tuple(pieces[rank] for rank in range(len(pieces))), pattern)


def _find_merge_pair(piece: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Replay earlier merges on ``piece`` and return the only token pair that can produce it."""
    parts = [bytes([byte]) for byte in piece]
    while len(parts) > 2:
        pairs = enumerate(pairwise(parts))
        rank, i = min(
            (ranks.get(left + right, len(ranks)), i) for i, (left, right) in pairs
        )
        if rank > ranks[piece]:
            raise BarwrightError(
                f"The token {piece!r} is not a merge of two earlier tokens."
            )
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, max_cached_words: int = MAX_CACHED_WORDS
) -> DataFrame:
    """Tokenize ``text`` and add the token ids as an ``ids`` column.

    Special tokens are not recognized. Null and empty texts give no ids, and ties between pairs
    merge leftmost first. ``max_cached_words`` limits the broadcast cache of frequent words and does
    not affect the output. Only ``text`` is read, so null document ids and duplicate rows are safe.
    """
    words = F.regexp_extract_all(
        text_or_empty(), F.lit(_to_jvm_pattern(vocabulary.pattern)), 0
    )
    frequent_df = _get_frequent_words(
        docs.select(F.explode(words).alias("word")), max_cached_words
    )
    sc = docs.sparkSession.sparkContext
    # Every task must deserialize the rank map, so use at most one per core for this bounded table.
    frequent_df = frequent_df.coalesce(sc.defaultParallelism)
    encoded_df = frequent_df.withColumn("ids", encode_word(F.col("word"), vocabulary))
    word_cache = sc.broadcast(encoded_df.toArrow())

    @F.arrow_udf("ARRAY<STRUCT<rare: STRING, ids: ARRAY<INT>>>")
    def look_up_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_words, ids = (
            word_cache.value[name].combine_chunks() for name in ("word", "ids")
        )
        for batch in batches:
            chunk_ids = batch.offsets.to_numpy()[:-1] // _WORDS_PER_BATCH
            for start, end in pairwise(
                [*np.unique(chunk_ids, return_index=True)[1], len(batch)]
            ):
                yield _split_into_runs(batch[start:end], cached_words, ids)

    def encode_run(run: Column) -> Column:
        with_rare = F.array_append(
            _encode_segments(run["rare"], vocabulary), run["ids"]
        )
        return F.when(run["rare"].isNull(), F.array(run["ids"])).otherwise(with_rare)

    # Flatten outside the lambda, where generated code copies the ids without boxing them.
    return docs.withColumn(
        "ids", F.flatten(F.flatten(F.transform(look_up_words(words), encode_run)))
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. A null or unknown id becomes U+FFFD."""
    return concat_pieces(ids, vocabulary.pieces)


def pack_token_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """Pack token ids as little-endian uint32 values, the format that training jobs memory-map."""
    return concat_pieces(
        ids, [i.to_bytes(4, "little") for i in range(len(vocabulary.pieces))]
    )


def concat_pieces(ids: Column, pieces: Sequence[bytes]) -> Column:
    """Look up each id in ``pieces`` and concatenate the results into one binary value."""
    encoded = [base64.b64encode(piece).decode() for piece in pieces]
    piece_table = hide_from_plan(
        large_literal(encoded, "ARRAY<BINARY>"), "ARRAY<BINARY>"
    )
    selected = let(
        piece_table, lambda table: F.transform(ids, lambda i: F.get(table, i))
    )
    # Only strings can be concatenated in linear time, but a lambda would copy each one it returns.
    # Both casts preserve the bytes, even if they are not valid UTF-8.
    return F.array_join(selected.cast("ARRAY<STRING>"), "", "�").cast("binary")


def encode_word(word: Column, vocabulary: Vocabulary) -> Column:
    """Encode one non-empty match of the split pattern as token ids."""
    return F.flatten(_encode_segments(word, vocabulary))


def _encode_segments(word: Column, vocabulary: Vocabulary) -> Column:
    vocab_size = len(vocabulary.pieces)
    buckets: list[dict[int, int]] = [{} for _ in range(_RANK_BUCKETS)]
    for (left, right), rank in vocabulary.merges.items():
        pair = left << 32 | right
        buckets[pair % _RANK_BUCKETS][pair] = rank
    parsed = large_literal(buckets, "ARRAY<MAP<STRING, BIGINT>>")
    rank_map = hide_from_plan(parsed, "ARRAY<MAP<BIGINT, BIGINT>>")
    byte_ids = large_literal(
        [vocabulary.ranks[bytes([byte])] for byte in range(256)], "ARRAY<BIGINT>"
    )
    # Latin-1 maps every byte to exactly one character.
    characters = F.split(F.decode(word.cast("binary"), "ISO-8859-1"), "")
    segments = let(
        F.transform(characters, F.ascii), lambda x: _split_into_segments(x, vocabulary)
    )

    def encode_segment(segment: Column) -> Column:
        ids = F.transform(segment, lambda byte: F.get(byte_ids, byte))
        return let(
            rank_map,
            lambda ranks: _MergeLoop(ranks, F.lit(vocab_size).cast("long")).apply(ids),
        )

    return F.transform(segments, encode_segment)


def _split_into_segments(word: Column, vocabulary: Vocabulary) -> Column:
    """Split a long byte array between bytes never adjacent in a token, which no merge can cross."""
    neighbours = large_literal(vocabulary.neighbours, "ARRAY<BIGINT>")
    length = F.size(word)

    def is_boundary(index: Column) -> Column:
        pair = 256 * word[index - 1] + word[index]
        return F.getbit(neighbours[F.shiftright(pair, 6)], pair % 64) == 0

    def split_at(boundaries: Column) -> Column:
        starts = F.array_prepend(boundaries, 0)
        ends = F.array_append(boundaries, length)
        return F.zip_with(
            starts, ends, lambda start, end: F.slice(word, start + 1, end - start)
        )

    segments = let(F.filter(F.sequence(F.lit(1), length - 1), is_boundary), split_at)
    return F.when(length > _LONG_WORD_BYTES, segments).otherwise(F.array(word))


@cache
def _to_jvm_pattern(pattern: str) -> str:
    """Adapt a regex to the JVM, using Python's Unicode data for code points unassigned there."""
    categories = "".join(
        unicodedata.category(chr(code))[0] for code in range(sys.maxunicode + 1)
    )
    for category in "LN":
        runs = re.finditer(f"{category}+", categories)
        ranges = "".join(f"{chr(run.start())}-{chr(run.end() - 1)}" for run in runs)
        char_class = rf"\p{{{category}}}"
        pattern = pattern.replace(char_class, rf"[{char_class}[\p{{Cn}}&&[{ranges}]]]")
    return f"(?U){pattern}"


@dataclass(frozen=True)
class _MergeLoop:
    """The BPE merge loop over an array of packed 64-bit cells.

    A cell stores a token id in its low 32 bits and the rank of its merge with the next token in its
    high 32 bits. The minimum cell is therefore the next merge, and a merge updates only two cells.
    ``none`` is a sentinel id that never merges; it pads both ends and also means "no rank".
    """

    rank_map: Column
    none: Column

    def apply(self, ids: Column) -> Column:
        def extract_tokens(state: Column) -> Column:
            unpadded = F.slice(state["cells"], 2, F.size(state["cells"]) - 2)
            return F.transform(unpadded, lambda cell: _cell_token(cell).cast("int"))

        def run_merges(padded: Column) -> Column:
            last_batch = F.floor(F.log2(F.size(padded) / _FIRST_STEPS + 1)).cast("int")
            initial = _state(self._cells(padded))
            return F.aggregate(
                F.sequence(F.lit(0), last_batch), initial, self._steps, extract_tokens
            )

        return let(F.concat(F.array(self.none), ids, F.array(self.none)), run_merges)

    def _cell(self, token: Column, next_token: Column) -> Column:
        pair = F.shiftleft(token, 32).bitwiseOR(next_token)
        rank = F.get(self.rank_map, (pair % _RANK_BUCKETS).cast("int"))[pair]
        return F.shiftleft(F.coalesce(rank, self.none), 32).bitwiseOR(token)

    def _cells(self, ids: Column) -> Column:
        return F.zip_with(ids, F.slice(ids, 2, F.size(ids)), self._cell)

    def _unfinished(self, state: Column) -> Column:
        return state["best"] < F.shiftleft(self.none, 32)

    def _steps(self, state: Column, batch_index: Column) -> Column:
        """Run one batch of merge steps if any merges remain.

        Steps are batched because ``aggregate`` cannot exit early and copies its state on no-ops.
        """
        n_steps = F.least(
            (_FIRST_STEPS * 2**batch_index).cast("long"), F.size(state["cells"]) - 3
        )
        next_state = F.aggregate(
            F.array_repeat(F.lit(0), n_steps.cast("int")), state, self._step
        )
        return F.when(self._unfinished(state), next_state).otherwise(state)

    def _step(self, state: Column, _: Column) -> Column:
        cells, best = state["cells"], state["best"]
        occurrences = F.size(cells) - F.size(F.array_remove(cells, best))
        is_repetitive = (F.size(cells) > 4 * _MANY) & (occurrences >= _MANY)
        merged = F.when(is_repetitive, self._merge_all(cells, best))
        merged = merged.otherwise(self._merge_first(cells, best))
        return F.when(self._unfinished(state), _state(merged)).otherwise(state)

    def _merge_first(self, cells: Column, best: Column) -> Column:
        def splice(pos: Column) -> Column:
            before = _cell_token(F.get(cells, pos - 2))
            after = _cell_token(F.get(cells, pos + 1))
            updated = F.array(
                self._cell(before, _cell_rank(best)),
                self._cell(_cell_rank(best), after),
            )
            return F.concat(
                F.slice(cells, 1, pos - 2), updated, F.slice(cells, pos + 2, 2**30)
            )

        return let(F.array_position(cells, best).cast("int"), splice)

    def _merge_all(self, cells: Column, best: Column) -> Column:
        """Merge every occurrence of the best pair, so runs of one byte take near-linear time.

        This is safe because a token ranks after both its parts, so no other merge can intervene.
        """
        right = _cell_token(F.get(cells, F.array_position(cells, best).cast("int")))
        serialized = F.array_join(
            F.transform(cells, lambda cell: _cell_token(cell).cast("string")), "  "
        )
        pair = F.format_string(" %d  %d ", _cell_token(best), right)
        rewritten = F.replace(
            serialized, pair, F.format_string(" %d ", _cell_rank(best))
        )
        return let(F.split(rewritten, "  ").cast("ARRAY<BIGINT>"), self._cells)


def _cell_token(cell: Column) -> Column:
    return cell.bitwiseAND(0xFFFFFFFF)


def _cell_rank(cell: Column) -> Column:
    return F.shiftright(cell, 32)


def _state(cells: Column) -> Column:
    return let(
        cells, lambda x: F.struct(F.array_min(x).alias("best"), x.alias("cells"))
    )


def _get_frequent_words(words: DataFrame, limit: int) -> DataFrame:
    """Return the short words above the lowest frequency cutoff that yields at most ``limit``."""
    counts = (
        words.filter(F.octet_length("word") <= MAX_CACHED_WORD_BYTES)
        .groupBy("word")
        .count()
    )
    # Eight log-scale bands per doubling limit the histogram to 504 rows for any corpus.
    band = F.floor(8 * F.log2("count")).alias("band")
    banded = checkpoint(counts.filter("count > 1").select("word", band))
    histogram = banded.groupBy("band").count().orderBy(F.desc("band")).collect()
    running_totals = accumulate(row["count"] for row in histogram)
    top_bands = [
        row["band"] for row, total in zip(histogram, running_totals) if total <= limit
    ]
    return banded.filter(F.col("band").isin(top_bands)).select("word")


def _split_into_runs(
    word_lists: pa.ListArray, cached_words: pa.Array, cached_ids: pa.ListArray
) -> pa.ListArray:
    """Split each word list into runs: a ``rare`` word or null, then the ``ids`` of cached words."""
    words = word_lists.flatten()
    row_offsets = word_lists.offsets.to_numpy() - word_lists.offsets[0].as_py()
    ids = cached_ids.take(pc.index_in(words, cached_words))
    is_rare = ids.is_null().to_numpy(zero_copy_only=False)
    run_offsets = np.union1d(np.flatnonzero(is_rare), row_offsets)
    rare_words = words.take(pa.array(run_offsets[:-1], mask=~is_rare[run_offsets[:-1]]))
    run_token_ids = pa.ListArray.from_arrays(ids.offsets.take(run_offsets), ids.values)
    runs = pa.StructArray.from_arrays([rare_words, run_token_ids], ["rare", "ids"])
    return pa.ListArray.from_arrays(np.searchsorted(run_offsets, row_offsets), runs)
