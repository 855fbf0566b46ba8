"""Test that the prefix-filtered join matches a brute-force sliding-window search."""

import random

import pytest

from barwright.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_benchmark_matches,
    measure_contamination,
)
from barwright.session import BROADCAST_CELLS_CONF
from tests.llm import naive
from tests.llm.corpus import (
    SHARED_LINE,
    check_and_collect_annotations,
    make_documents,
    generate_text,
    table,
)

RESULT_COLUMNS = ["n_words", "n_hit", "spans", "item_ids", "contaminated"]


def make_benchmark(spark, items):
    return table(spark, "item_id BIGINT, text STRING", items)


@pytest.mark.parametrize("broadcast_cells", [0, 10**6])
def test_matches_brute_force(spark, setting, broadcast_cells):
    setting(BROADCAST_CELLS_CONF, broadcast_cells)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(1)

    def make_random_text(num_words):
        # Use a tiny vocabulary so that most shingles are frequent and windows repeat by chance.
        return "".join(
            rng.choice(["a", "A", "é", "É"]) + rng.choice(" ,_\n")
            for _ in range(num_words)
        )

    items = [
        (item_id, make_random_text(num_words))
        for item_id, num_words in enumerate([6, 9, 10, 11, 25, 40, 40])
    ]
    items += [
        (20, "Lonely"),
        (21, "two words"),
        (22, "..."),
        (23, None),
        (100, items[4][1]),
    ]
    texts = {doc_id: make_random_text(rng.randrange(150)) for doc_id in range(150)}
    texts |= {
        200: items[4][1],
        201: items[2][1][:-2],
        202: "lonely, TWO-words",
        203: "two",
    }

    expected = naive.find_contamination(texts, items)
    for row in measure_contamination(
        make_documents(spark, texts), make_benchmark(spark, items)
    ).collect():
        n_words, hit_positions, item_ids = expected.pop(row.doc_id)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            sorted(item_ids),
        )
        assert {pos for span in row.spans for pos in range(*span)} == hit_positions
        assert row.contaminated == bool(hit_positions)
    assert not expected


def test_partial_containment_matches_item_with_one_word_replaced(spark):
    words = [f"w{i}" for i in range(20)]
    single_edit_texts = [
        " ".join(["intro", *words[:i], "other", *words[i + 1 :]]) for i in range(20)
    ]
    double_edit_text = " ".join([*words[:5], "x", *words[6:12], "y", *words[13:]])
    docs = make_documents(spark, [*single_edit_texts, double_edit_text])
    items = make_benchmark(spark, [(1, " ".join(words))])
    matches = find_benchmark_matches(
        docs, items, MatchConfig(window_words=50, containment=0.8)
    )
    assert set(matches.select("row.doc_id", "start", "end").collect()) == {
        (doc_id, 1, 21) for doc_id in range(20)
    }


def test_handles_edge_case_rows_and_empty_input(spark, odd, nothing):
    last_line = generate_text("long 3999", 30)
    items = make_benchmark(
        spark, [(None, SHARED_LINE), (7, last_line), (7, last_line), (8, "")]
    )
    for row in check_and_collect_annotations(
        measure_contamination(odd, items), odd, RESULT_COLUMNS
    ):
        expected_footer_hits = (8 * (SHARED_LINE in (row.text or "")), [])
        assert (row.n_hit, row.item_ids) == (
            (30, [7]) if row.doc_id == 13 else expected_footer_hits
        )

    clean_df = drop_contaminated(odd, items)
    assert clean_df.columns == odd.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 10, 11, 12, 14]
    assert measure_contamination(nothing, items).isEmpty()
    assert drop_contaminated(odd, make_benchmark(spark, [])).count() == odd.count()


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="containment"):
        MatchConfig(containment=0)
