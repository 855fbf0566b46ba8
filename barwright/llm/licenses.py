"""Detect license statements by their compression similarity to license templates.

Spark extracts candidate blocks around license keywords. Each block is compressed once per template,
using the template as a zstandard raw dictionary, and templates are ranked by bytes saved. Candidate
matches are then verified with a word-level diff, since a different version number barely affects
the compressed size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from barwright.llm.expressions import let, large_literal
from barwright.llm.license_templates import (
    LICENSE_TEMPLATES,
    LICENSE_CATEGORIES,
    LicenseTemplate,
)
from barwright.llm.rows import join_derived_columns, row_key

# Word prefixes that mark a candidate block. Every template must contain at least one.
LICENSE_KEYWORDS = (
    "licens",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "software",
    "commons",
    "cc0",
)

# Minimum bytes saved for a candidate match, as a fraction of what the template saves on itself.
MIN_REDUCTION = 0.4
# Maximum fraction of words in which a confirmed statement may differ from its template.
MAX_DIFFERENCE = 0.1
# Adding or removing one of these words changes what a license allows, as does removing a number.
CRITICAL_WORDS = (
    "no",
    "non",
    "not",
    "never",
    "only",
    "except",
    "without",
    "lesser",
    "affero",
)

_DIFF_SCHEMA = "start INT, end INT, missing ARRAY<STRING>, added ARRAY<STRING>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Add ``licenses``, their most restrictive category (``terms``) and ``findings`` to every row.

    Each finding has a ``license``, ``start`` and ``end`` word offsets, its compression score
    (``reduction``), the words ``missing`` from and ``added`` to the template, and a ``confirmed``
    flag. When findings overlap, only the best is kept: confirmed first, then by word agreement,
    then by rank. ``licenses`` holds the sorted ids of the confirmed findings. If there are none,
    including for null or empty text, ``licenses`` is empty and ``terms`` is null.
    """
    candidates_df = _rank_templates(
        extract_candidate_blocks(docs, templates, keywords), templates
    )
    sort_keys = (~F.col("confirmed"), -F.col("agreement"), F.col("rank"))
    finding_cols = (
        "start",
        "end",
        "license",
        "terms",
        "confirmed",
        "reduction",
        "missing",
        "added",
    )
    ranked = F.sort_array(
        F.collect_set(F.struct(*sort_keys, F.struct(*finding_cols).alias("finding")))
    )
    findings_by_row = _verify_template_matches(candidates_df, templates).groupBy("row")
    findings_by_row = findings_by_row.agg(
        F.sort_array(_drop_overlapping_findings(ranked["finding"])).alias("findings")
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        findings = F.coalesce(result["findings"], F.array())
        confirmed = F.filter(findings, lambda finding: finding["confirmed"])
        categories = F.array_intersect(
            F.lit(list(LICENSE_CATEGORIES)), confirmed["terms"]
        )
        return {
            "licenses": F.sort_array(F.array_distinct(confirmed["license"])),
            "terms": F.try_element_at(categories, F.lit(-1)),
            "findings": findings,
        }

    return join_derived_columns(docs, findings_by_row, build_output_columns)


def extract_candidate_blocks(
    docs: DataFrame, templates: Sequence[LicenseTemplate], keywords: Sequence[str]
) -> DataFrame:
    """Return ``row``, ``first_word`` and ``block`` for the word spans around license keywords.

    Spans are wide enough to fit any template. Long spans are split into blocks that overlap by
    more than the longest template, so every statement is fully contained in at least one block.
    """
    radius = (
        max(
            _max_keyword_distance(_tokenize(template.wording), keywords)
            for template in templates
        )
        + 2
    )
    stride = 2 * max(len(_tokenize(template.wording)) for template in templates)
    keyword_pattern = "|".join(map(re.escape, keywords))

    def merge_into_spans(positions: Column) -> Column:
        def has_gap(index: Column, neighbor: Column) -> Column:
            return F.coalesce(
                F.abs(F.get(positions, neighbor) - F.get(positions, index))
                > 2 * radius,
                F.lit(True),
            )

        span_starts = F.filter(positions, lambda _, index: has_gap(index, index - 1))
        span_ends = F.filter(positions, lambda _, index: has_gap(index, index + 1))
        return F.zip_with(
            span_starts,
            span_ends,
            lambda a, b: F.struct(a.alias("first"), b.alias("last")),
        )

    normalized_text = F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens"))
    words = F.regexp_extract_all(normalized_text, F.lit(r"[\p{L}\p{N}]+"), 0)
    candidates_df = docs.where(F.col("text").rlike(f"(?i){keyword_pattern}|licenc"))
    candidates_df = candidates_df.select(row_key().alias("row"), words.alias("words"))
    keyword_positions = F.transform(
        "words",
        lambda word, index: F.when(word.rlike(f"^(?:{keyword_pattern})"), index),
    )
    spans_df = candidates_df.select(
        "*", F.inline(let(F.array_compact(keyword_positions), merge_into_spans))
    )

    start = F.greatest(F.col("first") - radius, F.lit(0))
    end = F.col("last") + radius + 1
    blocks_df = spans_df.withColumn(
        "first_word", F.explode(F.sequence(start, "last", F.lit(stride)))
    )
    length = F.least(end - F.col("first_word"), F.lit(2 * stride))
    block = F.concat_ws(" ", F.slice("words", F.col("first_word") + 1, length))
    return blocks_df.select("row", "first_word", block.alias("block"))


class CompressionScorer:
    """Measures the bytes saved by using each template as a compression dictionary for a block."""

    def __init__(self, template_texts: Sequence[str]) -> None:
        self._plain = self._primed(None)
        self._with_wording = [self._primed(text.encode()) for text in template_texts]

    def savings(self, block: str) -> list[int]:
        """Return the bytes saved by each template, relative to using no dictionary."""
        # Add compressible padding so that zstandard does not store a short block uncompressed.
        data = block.encode() + bytes(64)
        baseline_size = len(self._plain.compress(data))
        return [
            baseline_size - len(compressor.compress(data))
            for compressor in self._with_wording
        ]

    @staticmethod
    def _primed(template_bytes: bytes | None) -> zstandard.ZstdCompressor:
        dictionary = template_bytes and zstandard.ZstdCompressionDict(
            b"\n " + template_bytes + b" " + 8 * b"\n",
            dict_type=zstandard.DICT_TYPE_RAWCONTENT,
        )
        # Negative levels disable entropy coding of literals, which would mask small savings.
        return zstandard.ZstdCompressor(level=-1, dict_data=dictionary)


def diff_against_template(
    template: list[str], block: list[str]
) -> tuple[int, int, list, list]:
    """Align a template within a block and return (start, end, missing words, added words)."""
    anchor = SequenceMatcher(None, template, block, autojunk=False).find_longest_match()
    margin = len(template) // 4 + 1
    offset = max(anchor.b - anchor.a - margin, 0)
    window = block[offset : anchor.b - anchor.a + len(template) + margin]
    matches = SequenceMatcher(
        None, template, window, autojunk=False
    ).get_matching_blocks()[:-1]
    alignment = {
        match.a + i: match.b + i for match in matches for i in range(match.size)
    }
    matched_positions = set(alignment.values())
    start = min(matched_positions, default=0)
    end = max(matched_positions, default=-1) + 1
    missing = [word for i, word in enumerate(template) if i not in alignment]
    added = [window[i] for i in range(start, end) if i not in matched_positions]
    return offset + start, offset + end, missing, added


def _tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))


def _max_keyword_distance(words: list[str], keywords: Sequence[str]) -> int:
    """Return the maximum distance, in words, from any template word to its nearest keyword."""
    keyword_positions = [
        i for i, word in enumerate(words) if word.startswith(tuple(keywords))
    ]
    if not keyword_positions:
        raise ValueError(
            f"The template '{' '.join(words[:8])}' holds none of the cues."
        )
    return max(
        min(abs(i - position) for position in keyword_positions)
        for i in range(len(words))
    )


def _rank_templates(
    blocks_df: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return one row per block and candidate ``template``, with its ``reduction`` and ``rank``."""
    template_texts = [" ".join(_tokenize(template.wording)) for template in templates]

    @F.arrow_udf("ARRAY<DOUBLE>")
    def compute_reductions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = CompressionScorer(template_texts)
        max_savings = np.maximum(
            [scorer.savings(text)[i] for i, text in enumerate(template_texts)], 1
        )
        for batch in batches:
            reductions = [
                scorer.savings(block) / max_savings for block in batch.to_pylist()
            ]
            yield pa.array(reductions, pa.list_(pa.float64()))

    scores = F.transform(
        compute_reductions("block"),
        lambda x, i: F.struct(x.alias("reduction"), i.alias("template")),
    )
    candidates = F.sort_array(
        F.filter(scores, lambda x: x["reduction"] >= MIN_REDUCTION), asc=False
    )
    ranked_df = blocks_df.select("*", F.posexplode(candidates).alias("rank", "winner"))
    return ranked_df.select(*blocks_df.columns, "rank", "winner.*")


def _verify_template_matches(
    candidates_df: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Diff each candidate against its template and keep those that match most of its words."""
    template_tokens = [_tokenize(template.wording) for template in templates]
    diff_type = DataType.fromDDL(_DIFF_SCHEMA)
    arrow_type = to_arrow_type(diff_type)

    @F.arrow_udf(diff_type)
    def compute_diffs(template_indexes: pa.Array, blocks: pa.Array) -> pa.Array:
        pairs = zip(template_indexes.to_pylist(), blocks.to_pylist())
        diffs = [
            diff_against_template(template_tokens[index], block.split())
            for index, block in pairs
        ]
        return pa.array(diffs, arrow_type)

    template_metadata = large_literal(
        [
            {**vars(template), "size": len(words)}
            for template, words in zip(templates, template_tokens)
        ],
        "ARRAY<STRUCT<license: STRING, terms: STRING, size: INT>>",
    )
    diffs_df = candidates_df.withColumns(
        {
            "facts": template_metadata[F.col("template")],
            "difference": compute_diffs("template", "block"),
        }
    ).select("row", "first_word", "rank", "reduction", "facts.*", "difference.*")

    n_changes = F.greatest(F.size("missing"), F.size("added"))
    has_critical_change = F.arrays_overlap(
        F.concat("missing", "added"), F.lit(list(CRITICAL_WORDS))
    )
    has_missing_number = F.exists("missing", lambda word: word.rlike(r"\d"))
    return diffs_df.where(2 * n_changes < F.col("size")).withColumns(
        {
            "start": F.col("first_word") + F.col("start"),
            "end": F.col("first_word") + F.col("end"),
            "agreement": F.col("size") - F.size("missing") - n_changes,
            "confirmed": (n_changes <= MAX_DIFFERENCE * F.col("size"))
            & ~has_critical_change
            & ~has_missing_number,
        }
    )


def _drop_overlapping_findings(findings: Column) -> Column:
    """Greedily select findings in order, skipping any that overlap one already selected."""

    def append_if_disjoint(acc: Column, finding: Column) -> Column:
        overlaps = F.exists(
            acc, lambda x: (x["start"] < finding["end"]) & (finding["start"] < x["end"])
        )
        return F.when(overlaps, acc).otherwise(F.array_append(acc, finding))

    return let(
        findings, lambda arr: F.aggregate(arr, F.slice(arr, 1, 0), append_if_disjoint)
    )
