"""Test SimHash fingerprints, anchors and connected components against an all-pairs reference."""

import random

import numpy as np
import pytest

from barwright.llm import simhash
from barwright.llm.components import find_component_roots
from barwright.llm.covering import COARSE_CODES, FINE_CODES, AnchorFinder
from barwright.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicates,
)
from tests.llm import naive
from tests.llm.corpus import (
    check_and_collect_annotations,
    make_documents,
    generate_text,
    table,
)


def flip_random_bits(rng, value, n_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def to_signed_int64(values):
    return np.array(list(values), np.uint64).view(np.int64)


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \x0b",
        "One",
        "one  TWO",
        "a b c",
        "a b c d",
        "É é x y z",
        generate_text(1, 500),
    ],
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode(), 3) % 2**64 == naive.fingerprint(text)


@pytest.mark.parametrize(
    ("code", "distance"),
    [(COARSE_CODES, 3), (FINE_CODES, 3), (COARSE_CODES, 0), (COARSE_CODES, 4)],
)
def test_nearby_fingerprints_collide_on_a_home_anchor(code, distance):
    rng = random.Random(distance)
    finder = AnchorFinder(code, distance)
    for _ in range(1000):
        fingerprint = rng.getrandbits(64)
        pair = (fingerprint, flip_random_bits(rng, fingerprint, distance))
        (_, left_anchors, left_is_home), (_, right_anchors, right_is_home) = (
            finder.visits(to_signed_int64([fp])) for fp in pair
        )
        assert left_is_home.sum() == right_is_home.sum() == 1
        assert (
            left_anchors[left_is_home] in right_anchors
            or right_anchors[right_is_home] in left_anchors
        )


@pytest.mark.parametrize("tile_rows", [8, 1024])
def test_edges_preserve_connectivity_in_dense_cluster(spark, tile_rows):
    rng = random.Random(1)
    center, chain = rng.getrandbits(64), [0]
    for _ in range(300):
        chain.append(flip_random_bits(rng, chain[-1], rng.choice([1, 3, 3, 3, 3, 4])))
    values = {
        *chain,
        2**64 - 1,
        *(flip_random_bits(rng, center, rng.randint(1, 5)) for _ in range(500)),
    }
    fingerprints = dict(zip(to_signed_int64(values).tolist(), values))

    fingerprints_df = table(spark, "fingerprint BIGINT", [(fp,) for fp in fingerprints])
    roots = dict(
        find_component_roots(
            link_fingerprints(fingerprints_df, SimHashConfig(tile_rows=tile_rows))
        ).collect()
    )
    assert {
        fp: roots.get(fp, fp) for fp in fingerprints
    } == naive.find_connected_components(fingerprints)


def test_splits_skewed_anchor_into_small_tiles(spark):
    assignments_df = spark.range(4000).selectExpr(
        "id AS fingerprint", "7L AS anchor", "id < 500 AS home"
    )
    tile_counts = (
        simhash._with_tiles(assignments_df, assignments_df, 100)
        .groupBy("tile")
        .count()
        .collect()
    )
    assert len(tile_counts) == 5 * 40 and max(row["count"] for row in tile_counts) < 300


def test_connected_components_of_path_and_star_graphs(spark):
    path_edges = spark.range(1, 300).selectExpr("id AS high", "id - 1 AS low")
    star_edges = spark.range(1000, 3000).selectExpr("3000L AS high", "id AS low")
    sizes_df = (
        find_component_roots(path_edges.union(star_edges)).groupBy("root").count()
    )
    assert dict(sizes_df.collect()) == {0: 299, 1000: 2000}


def test_near_duplicates_use_min_doc_id_as_component_id(spark):
    base_text = generate_text("base", 3000)
    texts = {
        5: base_text,
        3: base_text.replace("b", "B"),
        8: f"{base_text} added",
        1: generate_text(1),
        2: generate_text(2),
    }
    components_df = find_near_duplicates(make_documents(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert dict(components_df.collect()) == {1: 1, 2: 2, 3: 3, 5: 3, 8: 3}


def test_handles_edge_case_rows(odd, nothing):
    rows = check_and_collect_annotations(
        find_near_duplicates(odd), odd, ["fingerprint", "component_id"]
    )
    for row in rows:
        assert row.fingerprint % 2**64 == naive.fingerprint(row.text)
        assert row.component_id == (10 if row.doc_id in (11, 12) else row.doc_id)
    assert find_near_duplicates(nothing).isEmpty()


def test_deduplication_keeps_one_row_per_group(odd):
    null_id_duplicate = odd.filter("doc_id = 3").selectExpr(
        "NULL AS doc_id", "* EXCEPT (doc_id)"
    )
    deduplicated_df = drop_near_duplicates(odd.union(null_id_duplicate))
    assert deduplicated_df.columns == odd.columns
    doc_ids = sorted(row.doc_id or 0 for row in deduplicated_df.collect())
    assert doc_ids == [0, 1, 2, 2, 3, 4, 10, 13, 14]
