"""Test that jobs return the same rows when workers crash mid-task and the tasks are retried."""

import os

import pytest
from pyspark import TaskContext

from statlake.llm.alignment import token_alignments
from statlake.llm.chat import digest_conversations, format_conversations
from statlake.llm.languages import language_predictions
from statlake.llm.near_duplicates import near_duplicate_classes
from statlake.llm.neighbours import nearest_neighbours
from statlake.llm.packing import packed_pieces
from statlake.llm.repeated_passages import repeated_passages
from statlake.llm.token_files import token_file_inventory
from statlake.llm.vector_codes import compressed_vectors
from statlake.llm.web_archives import archive_inventory
from tests.tables import to_multiset


def conversation_digests(spark, data_dir):
    conversations = spark.read.parquet(f"{data_dir}/conversations.parquet")
    return digest_conversations(format_conversations(conversations))


@pytest.mark.parametrize(
    "job",
    [
        archive_inventory,
        token_file_inventory,
        packed_pieces,
        conversation_digests,
        nearest_neighbours,
        repeated_passages,
        near_duplicate_classes,
        language_predictions,
        token_alignments,
        compressed_vectors,
    ],
)
def test_worker_crash_after_first_batch_does_not_change_results(
    spark, data_root, tokenizer_dir, monkeypatch, tmp_path, job
):
    data_dir = str(data_root / "sf0.001")
    dataframe_cls = type(spark.range(0))
    expected = to_multiset(job(spark, data_dir))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_with_worker_crash(df, func, schema):
        def crash_on_first_attempt(batches):
            task_context = TaskContext.get()
            for batch in func(batches):
                yield batch
                if task_context.attemptNumber() == 0:
                    (tmp_path / f"died-{task_context.taskAttemptId()}").touch()
                    os._exit(1)

        return original_map_in_arrow(df, crash_on_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_worker_crash)
    assert expected and to_multiset(job(spark, data_dir)) == expected
    assert any(tmp_path.glob("died-*"))
