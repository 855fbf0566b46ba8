"""Test that license detection ignores formatting and rejects wording that changes the meaning."""

import textwrap

import pytest

from barwright.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from barwright.llm.licenses import scan_licenses
from tests.llm.corpus import (
    check_and_collect_annotations,
    make_documents,
    generate_text,
)

MIT = LICENSE_TEMPLATES[0].wording


def run_license_scan(spark, texts, *scan_args):
    return (
        scan_licenses(make_documents(spark, texts), *scan_args)
        .orderBy("doc_id")
        .collect()
    )


def test_detects_each_template_without_matching_similar_licenses(spark):
    layouts = [
        lambda text, seed: text,
        lambda text, seed: f"{generate_text(seed, 300)}\n{text.upper()}\n{generate_text(-seed)}",
        lambda text, seed: f"{generate_text(seed)} under the {text} of the {generate_text(seed + 1)}",
        lambda text, seed: textwrap.indent(textwrap.fill(text, 30), " * "),
    ]
    cases = [(template, layout) for template in LICENSE_TEMPLATES for layout in layouts]
    rows = run_license_scan(
        spark,
        [
            layout(template.wording, seed)
            for seed, (template, layout) in enumerate(cases)
        ],
    )
    assert [row.licenses for row in rows] == [
        [template.license] for template, _ in cases
    ]
    assert [row.terms for row in rows] == [template.terms for template, _ in cases]


def test_detects_short_notices_regardless_of_surrounding_text(spark):
    notices = ["Released under the MIT License.", "All rights reserved."]
    texts = [
        f"{generate_text(i)}\n{notices[i % 2]}\n{generate_text(-i, i % 30)}"
        for i in range(600)
    ]
    assert all(len(row.licenses) == 1 for row in run_license_scan(spark, texts))


def test_accepts_minor_rewording_but_rejects_changed_meaning(spark):
    # Deliberately altered; these are not real licenses.
    texts = [
        MIT.replace("any person", "any individual"),
        MIT.replace("is hereby granted", "is not hereby granted"),
        "Licensed under the Apache License, Version 1.1.",
        "She lost her driving license, and all the rights that were reserved for drivers.",
    ]
    reworded, negated, wrong_version, unrelated = run_license_scan(spark, texts)
    assert reworded.licenses == ["MIT"]
    assert [(finding.missing, finding.added) for finding in reworded.findings] == [
        (["person"], ["individual"])
    ]
    assert [
        (finding.license, finding.confirmed, finding.added)
        for finding in negated.findings
    ] == [("MIT", False, ["not"])]
    assert negated.licenses == wrong_version.licenses == unrelated.licenses == []


def test_detects_multiple_licenses_with_positions(spark):
    dual_text = "Intro. Released under the MIT Licence.\nAll rights reserved."
    all_templates_text = "\n".join(
        template.wording for template in 3 * LICENSE_TEMPLATES
    )
    long_text = f"{generate_text(1, 100_000)}\nLicensed under CC BY-NC 4.0."
    dual_row, all_templates_row, long_row = run_license_scan(
        spark, [dual_text, all_templates_text, long_text]
    )
    assert [
        (finding.start, finding.end, finding.terms) for finding in dual_row.findings
    ] == [
        (2, 6, "permissive"),
        (6, 9, "proprietary"),
    ]
    assert dual_row.terms == "proprietary"
    assert all_templates_row.licenses == sorted(
        {template.license for template in LICENSE_TEMPLATES}
    )
    assert long_row.licenses == ["CC-BY-NC-4.0"]


def test_custom_templates(spark):
    # A fictional license.
    templates = [
        LicenseTemplate(
            "LicenseRef-Tea", "permissive", "Whoever copies this owes the author a tea."
        )
    ]
    (row,) = run_license_scan(
        spark, ["Note: whoever copies this, owes the author a TEA"], templates, ["owes"]
    )
    assert row.licenses == ["LicenseRef-Tea"]
    with pytest.raises(ValueError, match="none of the cues"):
        run_license_scan(spark, [""], templates)


def test_handles_edge_case_rows(odd, nothing):
    notice_expr = (
        "IF(source <=> 'b', text, concat(text, ' All rights reserved.')) AS text"
    )
    docs = odd.selectExpr("* EXCEPT (text)", notice_expr)
    for row in check_and_collect_annotations(
        scan_licenses(docs), docs, ["licenses", "terms", "findings"]
    ):
        has_notice = "reserved" in (row.text or "")
        assert (len(row.findings), row.terms) == (
            (1, "proprietary") if has_notice else (0, None)
        )
    assert scan_licenses(nothing).isEmpty()
