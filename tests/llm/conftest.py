"""Fixtures for the text jobs. All text in these tests is synthetic."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from statlake.llm.encoding import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_dir():
    """Return the directory containing the tokenizer vocabulary files."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR doesn't name the folder of tokenizers")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))


@pytest.fixture
def small_batches(spark, many_partitions):
    """Use small Arrow batches so that groups span batch and partition boundaries."""
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, "7")
    yield
    spark.conf.unset(config_key)
