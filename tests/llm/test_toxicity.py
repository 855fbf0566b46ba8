"""Test fuzzy term matching, context handling and model training. All insults are synthetic."""

import random

import pytest

from barwright.llm.fuzzy import NO_TERM, FuzzyTermMatcher, allowed_edits
from barwright.llm.lexicon import SEED_TERMS, Lexicon
from barwright.llm.tables import sample_labelled_docs
from barwright.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, fit_toxicity_model
from tests.llm import naive
from tests.llm.corpus import (
    check_and_collect_annotations,
    make_documents,
    generate_text,
    table,
)

MODEL = ToxicityModel(
    Lexicon.of(dict.fromkeys(["idiot", "stupid", "scum", "worthless"], 1.0))
)


def make_labels(spark, rows):
    return table(spark, "doc_id BIGINT, label INT", rows)


def predict_toxic_flags(model, spark, texts):
    scored_rows = model.score(make_documents(spark, texts)).orderBy("doc_id").collect()
    return [row.score >= TOXICITY_THRESHOLD for row in scored_rows]


def test_fuzzy_matcher_agrees_with_brute_force_edit_distance():
    rng = random.Random(1)
    terms = sorted(
        {"".join(rng.choices("abcé", k=rng.randint(3, 10))) for _ in range(25)}
    )
    words = [
        "".join(rng.choices("aabbccéÉz", k=rng.randint(1, 11))) for _ in range(3000)
    ] + terms
    _, _, term_indices, edits = FuzzyTermMatcher(terms).scan(", ".join(words))
    assert set(edits) == {0, 1, 2}
    for word, actual in zip(words, zip(edits, term_indices), strict=True):
        distances = [
            (naive.edit_distance(word.lower(), term), index)
            for index, term in enumerate(terms)
        ]
        candidates = [
            pair for pair in distances if pair[0] <= allowed_edits(terms[pair[1]])
        ]
        assert actual == min(candidates, default=(0, NO_TERM))


def test_detects_misspelled_terms_with_positions(spark):
    text = "\U0001f600 Stup1d, id*ot and w0rthles: stupdi! But no scam or sum."
    (row,) = MODEL.score(make_documents(spark, [text])).collect()
    assert [
        (mention.term, mention.edits, mention.position) for mention in row.mentions
    ] == [
        ("stupid", 1, 0),
        ("idiot", 1, 1),
        ("worthless", 2, 3),
        ("stupid", 1, 4),
    ]
    assert all(
        text[mention.start :].startswith(mention.word) for mention in row.mentions
    )


def test_context_distinguishes_abuse_from_benign_mentions(spark):
    cases = {
        "You idiot.": True,
        "What a stupid, worthless lot.": True,
        'He wrote "hello" to the stupid idiot, then "bye".': True,
        f"{generate_text(1, 50_000)} stupid worthless scum": True,
        "That was a stupid mistake.": False,
        f"stupid {generate_text(2, 1000)} worthless": False,
        'The letter read: "you stupid, worthless idiot".': False,
        "> you stupid idiot\nPlease keep it civil.": False,
        "They called him an idiot, and said he was stupid.": False,
        "You are not stupid, and you aren't worthless.": False,
    }
    assert predict_toxic_flags(MODEL, spark, list(cases)) == list(cases.values())


def test_learns_terms_and_benign_lookalikes_without_overfitting_to_duplicates(spark):
    rng = random.Random(1)
    insults = ["zorblax", "quenchik", "vexmung", "drabble"]
    clean_texts = [f"{generate_text(seed)} dribble, loser" for seed in range(300)]
    toxic_texts = [
        f"{generate_text(-seed)} {' '.join(rng.sample(insults, 2))}"
        for seed in range(300, 360)
    ]
    near_duplicates = [
        f"{generate_text('copied', 200)} harmless bystander zorblax vexmung {i}"
        for i in range(80)
    ]
    texts = [*clean_texts, *toxic_texts, *near_duplicates]
    labels = make_labels(
        spark,
        [(doc_id, int(doc_id >= len(clean_texts))) for doc_id in range(len(texts))],
    )
    model = fit_toxicity_model(make_documents(spark, texts), labels)

    assert set(model.lexicon.weights) == {*insults, *SEED_TERMS} - {"loser"}
    cases = [
        "zorblax vexmung",
        "z0rblax, quenchick!",
        "dribble dribble",
        "harmless bystander",
    ]
    assert predict_toxic_flags(model, spark, cases) == [True, True, False, False]


def test_training_sample_is_bounded_and_deterministic(spark):
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "'' AS text", "int(id % 3) AS label"
    )
    first, second = (
        sample_labelled_docs(docs, docs.repartition(n), 100).collect() for n in (1, 5)
    )
    assert len(first) == 100 and sorted(first) == sorted(second)
    assert {row.label for row in first} == {0, 1}


@pytest.mark.parametrize(
    "known", [[], [(1, 0), (1, 0), (None, 1), (3, None), (10, 0), (13, 0)]]
)
def test_handles_edge_case_rows_and_labels(spark, odd, known):
    model = fit_toxicity_model(odd, make_labels(spark, known))
    rows = check_and_collect_annotations(model.score(odd), odd, ["score", "mentions"])
    assert all(0 < row.score < TOXICITY_THRESHOLD for row in rows)
    check_and_collect_annotations(model.drop_toxic(odd), odd, [])
    assert predict_toxic_flags(model, spark, ["you stupid moron"]) == [True]


def test_handles_empty_corpus_and_lexicon(spark, odd, nothing):
    model = fit_toxicity_model(nothing, make_labels(spark, [(1, 1)]), seeds=())
    assert model.score(nothing).isEmpty()
    assert model.drop_toxic(odd).count() == odd.count()
