"""Compare jobs that have a SQL equivalent against DuckDB on the generated tables."""

import duckdb
import pytest

from statlake.llm.decontamination import benchmark_leaks
from statlake.llm.vector_codes import compressed_vectors
from statlake.llm.web_archives import archive_inventory
from statlake.sqltext import get_query_sql


@pytest.mark.parametrize(
    "job", [archive_inventory, benchmark_leaks, compressed_vectors]
)
def test_job_matches_reference_sql(spark, data_root, job):
    data_dir = data_root / "sf0.001"
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages", "embeddings"):
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        result = connection.sql(get_query_sql(job))
        columns = result.columns
        expected = result.fetchall()
    actual_df = job(spark, str(data_dir))
    assert expected and actual_df.columns == columns
    assert sorted(actual_df.collect()) == sorted(expected)
