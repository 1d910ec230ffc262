from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from shopwright.llm.tokenizing import load_tokenizer, read_definition


@pytest.fixture(scope="session")
def definition() -> str:
    return read_definition()


@pytest.fixture(scope="session")
def tokenizer(definition):
    return load_tokenizer(definition)


@pytest.fixture(scope="session")
def corpus(sample):
    """Return the sample documents and their labels as a pandas DataFrame indexed by doc_id."""
    docs, labels = (
        pq.read_table(f"{sample}/{name}.parquet").to_pandas().set_index("doc_id")
        for name in ("documents", "labels")
    )
    return docs.join(labels)
