"""Tests for the corpus pipeline with known cases per stage. Toxic words and PII are synthetic."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from presslens.llm import tables, tokens
from presslens.sources.tables import literal_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text
from tests.support import assert_same_rows

CLEAN_ROWS = [(n, random_text(60, n)) for n in range(100)] + [
    (100, random_text(100_000, 100))
]
TOXIC_ROWS = [(200 + n, random_text(60, 200 + n) + " blorg") for n in range(30)]
DUPLICATE_ROWS = [(300, CLEAN_ROWS[0][1]), (301, CLEAN_ROWS[1][1] + " and more")]
CONTAMINATED_ROWS = [(400, f"{random_text(40, 400)} {random_text(12, 999)}")]
PII_ROWS = [(500, "Write to jane [at] example.org or 192.0.2.7")]
ROWS = (
    CLEAN_ROWS
    + TOXIC_ROWS
    + DUPLICATE_ROWS
    + CONTAMINATED_ROWS
    + PII_ROWS
    + EDGE_CASE_ROWS
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, 1, int(doc_id >= 200))
        for doc_id, _ in CLEAN_ROWS[:80] + TOXIC_ROWS[:20]
    ]
    extra_columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    input_tables = {
        "documents": documents(spark, ROWS).withColumns(extra_columns),
        "labels": literal_table(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": literal_table(
            spark, [(1, random_text(30, 999))], "item_id long, text string"
        ),
    }
    for name, df in input_tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_changes_only_targeted_rows(spark, folder, monkeypatch):
    results = {}
    materialize = corpus_pipeline.materialize
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda docs, name: results.setdefault(name, materialize(docs, name)),
    )
    chunks = corpus_pipeline.run(spark, folder).orderBy("start").collect()

    non_toxic = [row for row in ROWS if row not in TOXIC_ROWS]
    deduplicated = {row for row in non_toxic if row[0] is not None} - {
        *DUPLICATE_ROWS,
        (9004, "two texts"),
    }
    masked = dict(deduplicated - set(CONTAMINATED_ROWS)) | {
        500: "Write to [EMAIL] or [IP]"
    }
    stage_outputs = [results[name] for name, _ in corpus_pipeline.STAGES]
    for docs, rows in zip(
        stage_outputs,
        [
            non_toxic,
            deduplicated,
            deduplicated - set(CONTAMINATED_ROWS),
            masked.items(),
        ],
    ):
        assert docs.dtypes == tables.read(spark, folder, "documents").dtypes
        expected = [
            (doc_id, text, None if text is None else len(text)) for doc_id, text in rows
        ]
        assert_same_rows(docs.select("doc_id", "text", "n_chars"), expected)

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_VOCABULARY)
    )
    assert {chunk.doc_id for chunk in chunks} == set(masked)
    for doc_id, text in masked.items():
        ids = np.frombuffer(
            b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id), "<u4"
        )
        assert tokenizer.decode(ids[:-1].tolist(), skip_special_tokens=False) == (
            text or ""
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[2:])
def test_stages_after_deduplication_preserve_edge_case_rows(spark, folder, name, stage):
    actual = stage(spark, documents(spark, EDGE_CASE_ROWS), folder).collect()
    assert_same_rows(
        [(row.doc_id,) for row in actual], [row[:1] for row in EDGE_CASE_ROWS]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_empty_input(spark, folder, name, stage):
    assert stage(spark, documents(spark, []), folder).collect() == []
