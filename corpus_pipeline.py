"""Preprocess raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR

DATA_DIR contains `documents`, `labels` and `benchmark` as Parquet. Each stage writes Parquet that
the next one reads, so intermediate results can be inspected and a failure loses at most one stage.
"""

import random
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from statlake.llm.decontamination import drop_contaminated
from statlake.llm.near_duplicates import drop_near_duplicates
from statlake.llm.packing import pack_documents
from statlake.llm.personal_data import mask_personal_data
from statlake.llm.toxicity import drop_toxic, fit_toxicity_model, is_held_out
from statlake.sources.folders import glob_exists, new_scratch_path


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on labelled documents and drop the documents it flags.

    Predictions depend only on the text, so duplicate rows are kept or dropped together. Null and
    empty texts are kept. If there are no labels, all rows are kept.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_toxicity_model(docs, labels.filter(~is_held_out(col("doc_id"))))
    return drop_toxic(docs, model)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id per near-duplicate cluster (similarity 0.8, five-word shingles).

    Null and blank texts form one cluster. Duplicate doc_ids are kept once, and all rows with a null
    doc_id are kept.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles.

    Each row is evaluated on its text alone. Null and empty texts are kept.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return drop_contaminated(docs, benchmark, threshold=0.8, shingle_words=5)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with tags and recompute `n_chars`. All rows are kept, and null texts stay null."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("bigint"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ids, packed into sequences that preserve the source mix.

    A null text yields only the end token. A null source is treated as a separate source, and
    duplicate rows are all packed.
    """
    return pack_documents(docs, sequence_length=2048)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the packed chunks.

    Each stage writes to its own subdirectory of `output_dir`, which defaults to a path in the
    checkpoint directory. Rerunning with the same `output_dir` skips completed stages.
    """
    output_dir = output_dir or new_scratch_path(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        if not glob_exists(spark, f"{path}/_SUCCESS"):
            # An interrupted write leaves only hidden files, unless it was already committing.
            if glob_exists(spark, f"{path}/[^_.]*"):
                raise FileExistsError(f"{path} holds files of an unfinished stage")
            # Use a new attempt id so task output from an interrupted write is not committed.
            write_options = {
                "mapreduce.job.application.attempt.id": random.randrange(1, 2**31)
            }
            stage(spark, docs, sf_dir).write.options(**write_options).parquet(
                path, mode="append"
            )
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Filter, deduplicate, mask and pack a corpus.")
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="the folder for the stages")
    arguments = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", False
    )
    run(builder.getOrCreate(), arguments.data_dir, arguments.output_dir)
