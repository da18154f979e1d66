"""Test that the pipeline catches defects injected into synthetic documents and keeps clean ones."""

import random
import shutil
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

import corpus_pipeline
from tests.llm.texts import generate_words, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def write_inputs(
    spark, data_dir, texts: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    rows = [
        (*row, None, [None, "web", "books"][i % 3], None) for i, row in enumerate(texts)
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    for name, table_rows, schema in [
        ("labels", labels, "doc_id bigint, toxic int"),
        ("benchmark", items, "item_id bigint, text string"),
    ]:
        spark.createDataFrame(table_rows, schema).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted():
    """Return the rows each stage should drop, the rows to retain, and the benchmark item."""
    rng = random.Random(0)

    def generate_text(n_words: int = 80) -> str:
        return " ".join(generate_words(rng, n_words))

    item = generate_text(25)
    clean_rows = [(n, generate_text()) for n in range(200)]
    # The toxic terms and the email address are synthetic.
    dropped_by_stage = {
        "toxicity": [
            (n, f"{generate_text(30)} zonk {generate_text(9)} wuzz {generate_text(30)}")
            for n in range(200, 230)
        ],
        "near_duplicates": [
            (300, clean_rows[0][1]),
            (301, clean_rows[1][1] + " more"),
            clean_rows[2],
            (303, ""),
        ],
        "decontamination": [(400, f"{generate_text(5000)} {item} {generate_text()}")],
    }
    edge_case_rows = [
        (250, None),
        (None, generate_text()),
        (251, generate_text(60_000)),
        (252, "Write to ada@example.org now"),
    ]
    return dropped_by_stage, clean_rows + edge_case_rows, item


def test_each_stage_drops_only_expected_rows(
    spark, tokenizer, planted, tmp_path, output
):
    dropped_by_stage, retained_rows, item = planted
    remaining = retained_rows + [
        row for rows in dropped_by_stage.values() for row in rows
    ]
    labels = [(n, int(n >= 200)) for n in range(225)]
    data_dir = write_inputs(spark, tmp_path, remaining, labels, [(1, item), (2, None)])
    packed_df = corpus_pipeline.run(spark, data_dir, output)

    dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    for name in STAGE_NAMES[:-1]:
        for row in dropped_by_stage.get(name, []):
            remaining.remove(row)
        if name == "personal_data":
            remaining[remaining.index(retained_rows[-1])] = (
                252,
                "Write to [EMAIL] now",
            )
        stage_df = spark.read.parquet(f"{output}/{name}")
        assert stage_df.dtypes == dtypes
        assert sorted((row[:2] for row in stage_df.collect()), key=str) == sorted(
            remaining, key=str
        )

    token_ids = defaultdict(list)
    for chunk in packed_df.orderBy("start").collect():
        token_ids[chunk.doc_id] += chunk.ids
    assert token_ids == {
        doc_id: tokenizer.encode(text or "").ids + [1] for doc_id, text in remaining
    }


def test_empty_tables_pass_through_every_stage(spark, tokenizer_dir, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [], []))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, output, monkeypatch
):
    data_dir = write_inputs(spark, tmp_path, [(n, "text") for n in range(9)], [], [])
    calls = []

    def pass_through(spark, docs, sf_dir):
        calls.append("passing")
        return docs

    def fail_once(spark, docs, sf_dir):
        calls.append("failing")
        should_fail = (col("doc_id") == 8) & lit(calls.count("failing") == 1)
        return docs.filter(when(should_fail, raise_error("lost")).otherwise(True))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", pass_through), ("second", fail_once)]
    )
    with pytest.raises(PySparkException):
        corpus_pipeline.run(spark, data_dir, output)
    # Simulate a killed driver, which leaves behind the output of its completed tasks.
    stale_task_dir = Path(output, "second", "_temporary", "0", "task_1")
    shutil.copytree(
        Path(output, "first"), stale_task_dir, ignore=shutil.ignore_patterns("[._]*")
    )
    for _ in range(2):
        assert corpus_pipeline.run(spark, data_dir, output).count() == 9
    assert calls == ["passing", "failing", "failing"]
