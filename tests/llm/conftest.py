"""Fixtures for the sample corpus and a seeded random generator for synthetic text."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest

from tests.llm.support import Row


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[Row]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)
