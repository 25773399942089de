"""Fixtures that load the sample corpus as plain Python rows."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_documents):
    return [(row["doc_id"], row["text"]) for row in sample_documents]
