"""Small test corpora. All text is synthetic, including the insults and misspellings."""

import random

import pyarrow as pa

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ñé ßö".split()

SHARED_LINE = "This footer is the same on every page."

# Names that the operators use for output or temporary columns.
CONFLICTING_COLUMN_NAMES = (
    "row key position word words line root rank count label host path found window "
    "_work _WORK_ score mentions keep fingerprint n_words kept ids terms a.b"
).split()


def generate_text(seed, num_words=60):
    """Generate deterministic synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3])))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def table(spark, schema, rows):
    column_names = [column.split()[0] for column in schema.split(", ")]
    if not rows:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(
        pa.table(dict(zip(column_names, map(list, zip(*rows))))), schema
    )


def make_documents(spark, texts):
    """Build a documents DataFrame from an id-to-text dict, or from texts with ids starting at 0."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return table(spark, "doc_id BIGINT, text STRING", list(rows))


def make_edge_case_rows():
    """Return rows with nulls in every column, empty and long texts, and a duplicate row and id."""
    normal_rows = [
        (doc_id, f"{generate_text(doc_id)}\n{SHARED_LINE}", "en", "a")
        for doc_id in range(1, 5)
    ]
    rows = [
        *normal_rows,
        normal_rows[0],
        (2, generate_text("another text under the same id"), "en", "a"),
        (None, f"{generate_text('no id')}\n{SHARED_LINE}", "en", None),
        (10, None, None, None),
        (11, "", "de", "b"),
        (12, " \n\t\n", None, "b"),
        (
            13,
            "\n".join(generate_text(f"long {line}", 30) for line in range(4000)),
            "en",
            "b",
        ),
        (14, "x" * 200_000, "en", "b"),
    ]
    return [(*row, row[1] and len(row[1]) or None) for row in rows]


def make_edge_case_documents(spark):
    """Build the edge-case rows with a constant column for each of ``CONFLICTING_COLUMN_NAMES``."""
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    extra_cols = (f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    return table(spark, schema, make_edge_case_rows()).selectExpr("*", *extra_cols)


def check_and_collect_annotations(result, docs, added_cols):
    """Assert that ``result`` only adds or replaces ``added_cols`` in ``docs``; return its rows."""
    assert set(result.columns) == {*docs.columns, *added_cols}
    rows = result.collect()
    passthrough_cols = [name for name in docs.columns if name not in added_cols]

    def normalize_rows(records):
        return sorted(repr([row[name] for name in passthrough_cols]) for row in records)

    assert normalize_rows(rows) == normalize_rows(docs.collect())
    return rows
