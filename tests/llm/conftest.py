"""Shared corpus fixtures."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return with_conflicting_columns(make_documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
