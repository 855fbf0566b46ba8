"""Test that each pipeline stage removes only the injected content it targets."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import naive
from tests.llm.corpus import SHARED_LINE, generate_text

BENCHMARK_ITEM = generate_text("item", 25)

# Synthetic test data, including the insults.
INJECTED_DOCUMENTS = {
    100: f"{generate_text(100)} you stup1d moron",
    101: f"{generate_text(101)}\n{SHARED_LINE}",
    102: f"{SHARED_LINE}\n{generate_text(102)}",
    103: f"{generate_text(103)}\n{SHARED_LINE}",
    104: generate_text(104, 3000),
    105: f"{generate_text(104, 3000)} edited",
    106: f"{generate_text(106)} {BENCHMARK_ITEM} {generate_text(107)}",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {i: generate_text(i) for i in range(40)} | INJECTED_DOCUMENTS
    tables = {
        "documents": {"doc_id": list(texts), "text": list(texts.values())},
        "labels": {"doc_id": range(40), "toxic": pa.array([0] * 40, pa.int32())},
        "benchmark": {"item_id": [0], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_pipeline_removes_only_injected_content(spark, data_dir, tmp_path):
    rows = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    expected = {doc_id: generate_text(doc_id) for doc_id in [*range(40), 101, 102]}
    expected |= {103: INJECTED_DOCUMENTS[103], 104: INJECTED_DOCUMENTS[104]}
    assert {row.doc_id: naive.tokenizer().decode(row.ids) for row in rows} == expected
    for row in rows:
        assert (
            row.decoded_sha256
            == hashlib.sha256(expected[row.doc_id].encode()).hexdigest()
        )

    stage_outputs = [
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    ]
    assert [df.count() for df in stage_outputs] == [46, 46, 45, 44, 44]
    assert stage_outputs[1].filter("n_chars != length(text)").isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, data_dir, odd, nothing, name, stage):
    result = stage(spark, odd, data_dir)
    assert result.count() == (9 if name == "simhash_near_dedup" else 12)
    if name != "byte_bpe":
        assert result.dtypes == odd.dtypes
        assert result.filter(
            "score != 'mine' OR `row` != 'mine' OR keep != 'mine'"
        ).isEmpty()
    assert stage(spark, nothing, data_dir).isEmpty()
