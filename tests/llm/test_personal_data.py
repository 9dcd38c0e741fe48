"""Tests for PII detection and masking. All PII is synthetic, and any obfuscation is deliberate."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from presslens.llm import personal_data, queries
from presslens.llm.__main__ import main
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text
from tests.support import assert_same_rows, physical_plan, read_table_rows

OBFUSCATED_PII = [
    ("email", "jane [at] example [dot] org"),
    ("email", "jane(AT)example.org"),
    ("email", "jane dot doe at mail.example dot org"),
    ("email", "jane @ example.org"),
    ("email", "jane_at_example.org"),
    ("email", "jаne@exаmple.οrg"),
    ("email", "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
    ("email", "ja\u200bne@exam\u00adple.org"),
    ("ip", "192[.]0[.]2[.]7"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("card", "four triple one 1111 1111 one-one-one-one"),
    ("card", "𝟒𝟏𝟏𝟏\u00a0١١١١ 1111‑1111"),
    ("phone", "plus one (two zero two) five five five-0142"),
    ("phone", "Two zero two five five five zero one double four"),
]
NON_PII_TEXTS = [
    "Look at example.org",
    "one or two at a time, on the dot",
    "order 2025550142",
    "1.2.3",
]
FRAGMENTS = [
    *"@.+- ()a_é😀\n0",
    "1",
    "255",
    "256",
    "4111 1111",
    "11111111",
    "x.org",
    "1.2",
    " dot ",
]


def reference_spans(text):
    """Find PII spans with conventional regexes that attempt a match at every position."""

    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match):
        weighted = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        ]
        return (
            16 <= len(weighted) <= 19
            and sum(n // 10 + n % 10 for n in weighted) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8).map("".join))
def test_unobfuscated_spans_match_reference_regexes(text):
    spans = personal_data.find_pii_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == reference_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


def test_obfuscated_pii_is_detected_and_masked_at_original_offsets(spark):
    cases = [
        (prefix, *case)
        for case in OBFUSCATED_PII
        for prefix in ("", "😀 six\u200b [dot] é; ")
    ]
    rows = [(n, f"{prefix}{value}, bye") for n, (prefix, _, value) in enumerate(cases)]
    spans_by_id = dict(
        personal_data.find_personal_data(documents(spark, rows)).collect()
    )
    masked = (
        personal_data.mask_personal_data(documents(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    for n, (prefix, kind, value) in enumerate(cases):
        assert (kind, len(prefix), len(prefix + value), True) in spans_by_id[n], value
        assert masked[n].text == f"{prefix}[{kind.upper()}], bye"


def test_non_pii_and_edge_case_rows_are_unchanged(spark):
    docs = documents(spark, [*enumerate(NON_PII_TEXTS), *EDGE_CASE_ROWS])
    spans_df = personal_data.find_personal_data(docs)
    assert "Exchange" not in physical_plan(spans_df)
    assert [row.spans for row in spans_df.collect()] == [[]] * docs.count()
    assert_same_rows(personal_data.mask_personal_data(docs), docs)
    assert personal_data.find_personal_data(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "unit", ["a", "7", "a@", "1 ", "+1", " at a.", random_text(9, 0)]
)
def test_long_texts_are_fully_scanned_in_linear_time(unit):
    text = unit * (300_000 // len(unit)) + "; jane [at] example.org"
    assert ("email", len(text) - 21, len(text), True) in personal_data.find_pii_spans(
        text
    )


def test_pii_report_on_sample_data(spark, given_dir):
    expected = []
    for row in read_table_rows(given_dir, "documents"):
        spans = reference_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in personal_data.PII_KINDS
        ]
        expected.append(
            (row["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert_same_rows(
        queries.personal_data_spans(spark, given_dir).drop("spans", "n_disguised"),
        expected,
    )


def test_cli_writes_report(spark, tmp_path):
    documents(spark, [(1, "at 192.0.2.7")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        [
            "personal_data_spans",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).first().spans == "ip:3:12"
