"""Find benchmark passages in documents using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of shingles with their offsets. A matching document span
can miss only a bounded number of them, so it must contain one of the window's rarest shingles (its
prefix). Only prefixes are joined, and only in-bounds candidates are verified word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.expressions import ascii_lower, let, text_or_empty
from barwright.llm.rows import join_derived_columns, row_key, anti_join_rows
from barwright.operators.joins import prepare_lookup_table
from barwright.session import checkpoint

# A word is a run of ASCII letters, digits and non-ASCII characters. Separators are listed
# individually because Java uses a lookup table for single characters but tests ranges sequentially.
_SEPARATORS = "".join(
    f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"

# Maximum size of the broadcast hash set used to prefilter shingles before a join.
_PREFILTER_SLOTS = 2**22


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark window.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches a document span of equal length that has at least a ``containment`` fraction of its
    ``shingle_words``-word shingles at the same offsets. A containment of 1 means an exact match.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if not (
            0 < self.containment <= 1 and 1 <= self.shingle_words <= self.window_words
        ):
            raise ValueError(
                "Need 0 < containment <= 1 and 1 <= shingle_words <= window_words."
            )

    def required(self, n_shingles: Column) -> Column:
        """Return the minimum number of a window's shingles that a match must contain."""
        return F.greatest(F.ceil(n_shingles * self.containment - 1e-9), F.lit(1)).cast(
            "int"
        )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` to every row.

    ``benchmark`` has the columns ``item_id`` and ``text``. ``spans`` holds the sorted matches as
    zero-based, end-exclusive word ranges; ``n_hit`` counts the words they cover. Null and empty
    texts have no words in either input. Duplicate items count once, and an item with a null id
    still matches but is left out of ``item_ids``. An empty benchmark flags no rows.
    """
    matches = find_benchmark_matches(docs, benchmark, config)
    matches_by_row = matches.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )

    def build_columns(row_matches: Column) -> dict[str, Column]:
        return {
            "n_hit": F.zeroifnull(_span_union_length(row_matches["spans"])).cast(
                "long"
            ),
            "spans": F.coalesce(row_matches["spans"], F.array()),
            "item_ids": F.coalesce(row_matches["item_ids"], F.array()),
            "contaminated": row_matches.isNotNull(),
        }

    with_word_counts = docs.withColumn(
        "n_words", F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    )
    return join_derived_columns(with_word_counts, matches_by_row, build_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` would flag, leaving the schema unchanged."""
    return anti_join_rows(docs, find_benchmark_matches(docs, benchmark, config))


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return all window matches as ``row`` (see ``row_key``), ``start``, ``end``, ``item_id``."""
    item_windows = checkpoint(_build_item_windows(benchmark, config))
    window_shingles = checkpoint(
        _window_shingles(item_windows.select("window").distinct(), config)
    )
    # Items shorter than a shingle use a smaller width, so there are at most shingle_words widths.
    widths = sorted(
        row["width"] for row in window_shingles.select("width").distinct().collect()
    )
    doc_shingles = _document_shingles(docs, widths or [config.shingle_words])

    frequencies = (
        _prefilter_shingles(doc_shingles, window_shingles)
        .groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
    )
    prefixes = prepare_lookup_table(
        _select_prefix_shingles(window_shingles, frequencies, config)
    )

    # Each probe row keeps only the words that a window containing its shingle could cover.
    radius = config.window_words - 1
    context_start = F.greatest(F.col("position") - radius, F.lit(0))
    probes = _prefilter_shingles(doc_shingles, prefixes).select(
        "row",
        "shingle",
        "position",
        F.size("words").alias("n_words"),
        context_start.alias("origin"),
        F.slice("words", context_start + 1, 2 * radius + 1).alias("nearby"),
    )
    length = F.size("window")
    start = F.col("position") - F.col("offset")
    long_enough = F.col("n_words") >= length
    in_bounds = start.between(0, F.col("n_words") - length)
    candidates = probes.join(prefixes, "shingle").filter(long_enough & in_bounds)

    span_words = F.slice(
        "nearby", F.greatest(start - F.col("origin"), F.lit(0)) + 1, length
    )
    verified = candidates.filter(_matches_window(span_words, F.col("window"), config))
    spans = verified.select(
        "row", start.alias("start"), (start + length).alias("end"), "window"
    )
    return spans.join(prepare_lookup_table(item_windows), "window").drop("window")


def _tokenize_text() -> Column:
    return F.regexp_extract_all(
        ascii_lower(text_or_empty()), F.lit(WORD_PATTERN), 0
    ).alias("words")


def _shingle_hash(
    words: Column, start: Column, width: Column, max_width: int
) -> Column:
    """Hash ``width`` words. Collisions only add candidates, which verification rejects."""
    return F.xxhash64(
        *(F.when(width > i, F.get(words, start + i)) for i in range(max_width))
    )


def _build_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the distinct ``(item_id, window)`` pairs, where ``window`` is an array of words."""
    items = benchmark.select("item_id", _tokenize_text()).filter(F.size("words") > 0)
    last_start = F.greatest(F.size("words") - config.window_words, F.lit(0))
    starts = items.withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
    window = F.slice("words", F.col("start") + 1, config.window_words)
    return starts.select("item_id", window.alias("window")).distinct()


def _shingle_width(window: Column, config: MatchConfig) -> Column:
    return F.least(F.size(window), F.lit(config.shingle_words))


def _shingle_offsets(window: Column, config: MatchConfig) -> Column:
    return F.sequence(F.lit(0), F.size(window) - _shingle_width(window, config))


def _window_shingles(windows: DataFrame, config: MatchConfig) -> DataFrame:
    window = F.col("window")
    width = _shingle_width(window, config)
    with_offsets = windows.withColumn(
        "offset", F.explode(_shingle_offsets(window, config))
    )
    shingle = _shingle_hash(window, F.col("offset"), width, config.shingle_words)
    return with_offsets.withColumns({"width": width, "shingle": shingle})


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    tokenized = docs.select(row_key().alias("row"), _tokenize_text())
    by_width = tokenized.withColumn("width", F.explode(F.lit(widths)))
    last_start = F.size("words") - F.col("width")
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start))
    with_positions = by_width.withColumn("position", F.explode(starts))
    shingle = _shingle_hash(
        F.col("words"), F.col("position"), F.col("width"), max(widths)
    )
    return with_positions.withColumn("shingle", shingle)


def _prefilter_shingles(shingles: DataFrame, targets: DataFrame) -> DataFrame:
    """Keep shingles that may be in ``targets`` (few false positives); the rest is not shuffled."""
    slot = F.pmod("shingle", _PREFILTER_SLOTS)
    target_slots = targets.select(slot.alias("slot")).distinct()
    return shingles.join(F.broadcast(target_slots), slot == F.col("slot"), "left_semi")


def _select_prefix_shingles(
    window_shingles: DataFrame, frequencies: DataFrame, config: MatchConfig
) -> DataFrame:
    """Select each window's rarest shingles in the corpus, such that any match must contain one."""
    with_frequencies = window_shingles.join(frequencies, "shingle", "left").fillna(
        {"frequency": 0}
    )
    by_frequency = F.sort_array(
        F.collect_list(F.struct("frequency", "shingle", "offset"))
    )
    ordered = with_frequencies.groupBy("window").agg(by_frequency.alias("shingles"))
    prefix_length = F.size("shingles") - config.required(F.size("shingles")) + 1
    prefixes = ordered.select("window", F.inline(F.slice("shingles", 1, prefix_length)))
    return prefixes.filter("frequency > 0").drop("frequency")


def _matches_window(span_words: Column, window: Column, config: MatchConfig) -> Column:
    if config.containment == 1:
        return span_words == window
    width = _shingle_width(window, config)
    offsets = _shingle_offsets(window, config)

    def find_matching_offsets(words: Column) -> Column:
        return F.filter(
            offsets,
            lambda i: F.slice(words, i + 1, width) == F.slice(window, i + 1, width),
        )

    return F.size(let(span_words, find_matching_offsets)) >= config.required(
        F.size(offsets)
    )


def _span_union_length(spans: Column) -> Column:
    """Count the positions covered by the union of sorted spans."""

    def add_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        count = acc["count"] + end - F.greatest(acc["end"], span["start"])
        return F.struct(end.alias("end"), count.alias("count"))

    initial = F.struct(F.lit(0).alias("end"), F.lit(0).alias("count"))
    return F.aggregate(spans, initial, add_span, lambda acc: acc["count"])
