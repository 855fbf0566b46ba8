"""Test the corpus jobs on sample tables against SQL, brute-force references and holdout labels."""

import hashlib
import re
import zlib

import numpy as np
import pandas as pd
import pytest

from barwright.llm import definitions, jobs
from tests.comparison import assert_same_rows, auc, run_sql, to_pandas
from tests.llm import naive


@pytest.fixture
def run(spark, test_data):
    """Return a function that runs a job and joins its output to the documents and any labels."""

    def run_and_join_inputs(job, scale="sf0.01"):
        docs = pd.read_parquet(test_data / scale / "documents.parquet")
        result = to_pandas(job(spark, str(test_data / scale)))
        assert sorted(result["doc_id"]) == sorted(docs["doc_id"])
        labels = pd.read_parquet(test_data / scale / "labels.parquet")
        return result.merge(docs).merge(labels, "left")

    return run_and_join_inputs


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.line_dedup, definitions.LINE_DEDUP_SQL),
        (jobs.decontamination, definitions.DECONTAMINATION_SQL),
        (jobs.url_verdicts, definitions.URL_VERDICTS_SQL),
    ],
    ids=["line_dedup", "decontamination", "url_verdicts"],
)
def test_job_matches_reference_sql_without_python_udfs(
    spark, test_data, capsys, job, statement
):
    result = job(spark, str(test_data / "sf0.01"))
    assert_same_rows(
        to_pandas(result), run_sql(test_data / "sf0.01", statement).to_pandas()
    )
    result.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_license_scan(run):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "the MIT License",
    }
    for row in run(jobs.license_scan).itertuples():
        assert list(row.licenses) == [
            name for name, notice in notices.items() if notice in row.text
        ]


def test_byte_bpe(run):
    for row in run(jobs.byte_bpe).itertuples():
        token_ids = np.array(naive.tokenizer().encode_ordinary(row.text), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (
            len(token_ids),
            hashlib.sha256(token_ids).hexdigest(),
        )
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


def test_simhash_components(run):
    result = run(jobs.simhash_components).set_index("doc_id")
    fingerprints = {
        doc_id: naive.fingerprint(text) for doc_id, text in result["text"].items()
    }
    assert dict(result["fingerprint"]) == {
        doc_id: f"{fp:016x}" for doc_id, fp in fingerprints.items()
    }
    assert dict(result["component_id"]) == naive.find_connected_components(fingerprints)


def test_toxicity_scores_on_holdout_set(run):
    result = run(jobs.toxicity_scores, "sf0.1")
    assert list(result["held_out"]) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result["doc_id"]
    ]
    assert (result["predicted"] == (result["score"] >= 0.3)).all()
    holdout = result[result["held_out"]].dropna(subset="toxic")
    assert auc(holdout["score"], holdout["toxic"]) > 0.95
    assert holdout["predicted"][holdout["toxic"] == 1].mean() > 0.9
    assert holdout["predicted"][holdout["toxic"] == 0].mean() < 0.01


def test_holdout_labels_do_not_leak_into_toxicity_scores(spark, test_data, tmp_path):
    labels = pd.read_parquet(test_data / "sf0.01" / "labels.parquet")
    labels.loc[
        [zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels["doc_id"]], "toxic"
    ] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        test_data / "sf0.01" / "documents.parquet"
    )
    baseline_df, flipped_df = (
        jobs.toxicity_scores(spark, str(path))
        for path in (test_data / "sf0.01", tmp_path)
    )
    assert_same_rows(to_pandas(flipped_df), to_pandas(baseline_df))


def test_quality_scores_on_holdout_set(run):
    holdout = (
        run(jobs.quality_scores, "sf0.1").query("held_out").dropna(subset="quality")
    )
    assert (holdout["kept"] == holdout["quality"]).mean() > 0.98


def test_quality_rules(run):
    result = run(jobs.quality_rules)
    for row in result.itertuples():
        assert row[2:7] == naive.text_statistics(row.text)
    holdout_mask = [zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result["doc_id"]]
    keep_rates = (
        result[holdout_mask & ~result["base_failed"].to_numpy()]
        .groupby("quality")["kept"]
        .mean()
    )
    assert keep_rates[0] < 0.1 and keep_rates[1] > 0.97


def test_quality_rules_train_on_all_high_quality_non_holdout_docs(
    spark, tmp_path, monkeypatch
):
    doc_ids = np.arange(90_000)
    pd.DataFrame({"doc_id": doc_ids, "text": "word"}).to_parquet(
        tmp_path / "documents.parquet"
    )
    quality = (doc_ids % 10 > 0).astype("int32")
    pd.DataFrame({"doc_id": doc_ids, "quality": quality}).to_parquet(
        tmp_path / "labels.parquet"
    )
    trusted_ids = []
    original_fit = jobs.fit_likelihood_ratio

    def spy_fit(raw, trusted):
        trusted_ids.extend(to_pandas(trusted)["doc_id"])
        return original_fit(raw.limit(0), trusted.limit(0))

    monkeypatch.setattr(jobs, "fit_likelihood_ratio", spy_fit)
    jobs.quality_rules(spark, str(tmp_path))
    assert sorted(trusted_ids) == [
        i for i in doc_ids if i % 10 and zlib.crc32(b"%d" % i) % 4 != 2
    ]
