"""Covering codes over 64-bit words, whose codewords serve as anchors for a similarity join.

Each code is a direct sum of perfect codes, so every word has exactly one anchor within the covering
radius in every block: its home anchor. A word at Hamming distance ``d`` from that word lies within
the radius plus ``d`` of the same anchor. See Afrati, Das Sarma, Rajaraman, Rule, Salihoglu and
Ullman, "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce" (ICDT 2014).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PerfectCode:
    """A cyclic code of ``length`` bits whose Hamming balls of ``radius`` partition all words."""

    length: int
    generator: int
    radius: int

    @property
    def check_bits(self) -> int:
        """Number of parity bits: the low bits of a codeword, determined by its high bits."""
        return self.generator.bit_length() - 1

    def syndromes(self, words: np.ndarray) -> np.ndarray:
        """Return each word modulo the generator. Words with equal results differ by a codeword."""
        for bit in reversed(range(self.check_bits, self.length)):
            words = words ^ (words >> bit & 1) * (
                self.generator << bit - self.check_bits
            )
        return words


def repetition_code(length: int) -> PerfectCode:
    """Return the repetition code (all zeros or all ones) of an odd ``length``."""
    return PerfectCode(length, 2**length - 1, length // 2)


GOLAY_CODE = PerfectCode(23, 0b110001110101, 3)
HAMMING_CODE = PerfectCode(15, 0b10011, 1)

# Radius 14 and 2^26 anchors. At distance 3, each word is replicated to about 190 anchors.
COARSE_CODES = (GOLAY_CODE, GOLAY_CODE, repetition_code(9), repetition_code(9))
# Radius 8 and 2^36 anchors. Each word is replicated to about 590 anchors.
FINE_CODES = (GOLAY_CODE, GOLAY_CODE, HAMMING_CODE, repetition_code(3))


class AnchorFinder:
    """Assigns anchors to words so that any two words within ``distance`` bits share an anchor."""

    def __init__(self, codes: Sequence[PerfectCode], distance: int) -> None:
        if sum(code.length for code in codes) != 64:
            raise ValueError("The blocks of a covering code must add up to 64 bits.")
        self.distance = distance
        self._balls = [_SyndromeTable(code, distance) for code in codes]

    def visits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(word, anchor, is_home)`` arrays, one entry per anchor of a signed 64-bit word.

        An anchor can be a neighbour's home only if it exceeds the block radii by at most
        ``distance`` bits in total. Each pair needs to be compared only once, at the lower of its
        two home anchors, so anchors greater than a word's own home are skipped.
        """
        rows = np.arange(len(words))
        anchors = np.zeros_like(rows)
        excess = np.zeros_like(rows)
        shift = 0
        for table in self._balls:
            block = words >> shift & 2**table.code.length - 1
            syndromes = table.code.syndromes(block)
            parents, flips, block_excess = table.flips(
                syndromes[rows], self.distance - excess
            )
            rows = rows[parents]
            excess = excess[parents] + block_excess
            message = (block[rows] ^ flips) >> table.code.check_bits
            anchors = (
                anchors[parents] << table.code.length - table.code.check_bits | message
            )
            shift += table.code.length
        is_home = excess == 0
        is_needed = anchors <= anchors[is_home][rows]
        return words[rows[is_needed]], anchors[is_needed], is_home[is_needed]


class _SyndromeTable:
    """Bit-flip masks that reach a codeword within the radius plus ``distance``, by syndrome."""

    def __init__(self, code: PerfectCode, distance: int) -> None:
        self.code = code
        flips = np.zeros(1, np.int64)
        for bit in range(code.length):
            low_weight = flips[np.bitwise_count(flips) < code.radius + distance]
            flips = np.append(flips, low_weight | 1 << bit)
        excess = np.maximum(np.bitwise_count(flips).astype(np.int8) - code.radius, 0)
        self._steps = distance + 1
        buckets = code.syndromes(flips) * self._steps + excess
        order = np.argsort(buckets, kind="stable")
        self._flips = flips[order].astype(np.int32)
        self._excess = excess[order]
        bucket_sizes = np.bincount(buckets, minlength=self._steps << code.check_bits)
        self._bounds = np.append(0, np.cumsum(bucket_sizes))

    def flips(
        self, syndromes: np.ndarray, max_excess: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(row, mask, excess)`` for masks at most ``max_excess`` bits over the radius."""
        starts = self._bounds[syndromes * self._steps]
        counts = self._bounds[syndromes * self._steps + max_excess + 1] - starts
        rows = np.repeat(np.arange(len(counts)), counts)
        indices = np.arange(len(rows)) + (starts + counts - np.cumsum(counts))[rows]
        return rows, self._flips[indices], self._excess[indices]
