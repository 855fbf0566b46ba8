"""Exact set membership as a Spark expression, using a Bloom filter cascade.

The first filter stores the member keys. The second stores the first filter's false positives among
all keys that can be queried, the third stores the members that are false positives of the second,
and so on until a filter has no false positives. A key is a member if it matches an odd number of
consecutive filters, starting from the first.
See Larisch et al., "CRLite" (IEEE Symposium on Security and Privacy, 2017).
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.errors import BarwrightError
from barwright.llm.expressions import large_literal
from barwright.session import checkpoint

# Cap the total size of the filters, as they are shipped with every task. Fits about ten million keys.
MAX_BITS = 2**28

# Each probe halves the false positive rate. Every level triggers Spark jobs, so keep cascades shallow.
_MIN_PROBES = 7


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter that sets ``probes`` bits per key in a bit array of 64-bit ``words``."""

    seed: int
    probes: int
    words: tuple[int, ...]

    def holds(self, key: Column) -> Column:
        """Return true for every inserted key. False positives are possible."""
        words = large_literal(self.words, "ARRAY<BIGINT>")

        def is_bit_set(probe: Column) -> Column:
            bit_index = _bit_index(key, self.seed, probe, len(self.words))
            return F.getbit(words[F.shiftright(bit_index, 6)], bit_index % 64) == 1

        return F.forall(_probe_indices(self.probes), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """An ordered sequence of Bloom filters. Lookups are exact for the universe it was built over."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Return whether the key is a member. Most non-members short-circuit within two probes."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.holds(key) & ~is_member
        return is_member


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bits: int = MAX_BITS
) -> BloomCascade:
    """Build a cascade from the ``key`` column of ``members_df``, exact for the keys in ``universe_df``.

    Both inputs may contain duplicate keys, but no null keys. Only universe keys that pass the
    first filter are shuffled. Raises ``BarwrightError`` if the filters would exceed ``max_bits``.
    """
    member_keys_df = checkpoint(members_df.select("key").distinct())
    num_keys = member_keys_df.count()
    if not num_keys:
        return BloomCascade(())
    # Choose the probe count so the first filter has about as many false positives as it has keys.
    universe_size = universe_df.agg(F.approx_count_distinct("key")).first()[0]
    num_probes = max(math.ceil(math.log2(universe_size / num_keys + 1)), _MIN_PROBES)
    levels = [_build_bloom_filter(member_keys_df, num_keys, 0, num_probes, max_bits)]

    matched_df = universe_df.filter(levels[0].holds(F.col("key"))).select(
        "key", F.lit(False)
    )
    labeled_df = member_keys_df.withColumn("listed", F.lit(True)).union(matched_df)
    candidates_df = checkpoint(
        labeled_df.groupBy("key").agg(F.max("listed").alias("listed"))
    )
    while True:
        matches_all = reduce(
            operator.and_,
            (level.holds(F.col("key")) for level in levels[1:]),
            F.lit(True),
        )
        false_positives_df = candidates_df.filter(
            (F.col("listed") == (len(levels) % 2 == 0)) & matches_all
        )
        num_keys = false_positives_df.count()
        if not num_keys:
            return BloomCascade(tuple(levels))
        remaining_bits = max_bits - 64 * sum(len(level.words) for level in levels)
        levels.append(
            _build_bloom_filter(
                false_positives_df, num_keys, len(levels), _MIN_PROBES, remaining_bits
            )
        )


def _probe_indices(num_probes: int) -> Column:
    return F.sequence(F.lit(1), F.lit(num_probes))


def _bit_index(key: Column, seed: int, probe: Column, num_words: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(seed), probe), 64 * num_words).cast("int")


def _build_bloom_filter(
    keys_df: DataFrame, num_keys: int, seed: int, num_probes: int, remaining_bits: int
) -> BloomFilter:
    num_words = math.ceil(num_keys * num_probes / math.log(2) / 64)
    if 64 * num_words > remaining_bits:
        raise BarwrightError(
            f"A filter of {num_keys} keys needs {64 * num_words} bits; raise max_bits."
        )
    probes_df = keys_df.select(
        "key", F.explode(_probe_indices(num_probes)).alias("probe")
    )
    bits_df = probes_df.select(
        _bit_index(F.col("key"), seed, F.col("probe"), num_words).alias("bit")
    )
    words_df = bits_df.groupBy(F.shiftright("bit", 6)).agg(
        F.expr("bit_or(shiftleft(1L, bit % 64))")
    )
    words = [0] * num_words
    for index, word in words_df.collect():
        words[index] = word
    return BloomFilter(seed, num_probes, tuple(words))
