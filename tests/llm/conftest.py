import os
from pathlib import Path

import pytest

from tests.llm.corpora import build_edge_case_corpus
from tests.support import read_rows


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_rows(small_dir):
    return [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]


@pytest.fixture(params=["odd", "empty"])
def rows(request):
    return build_edge_case_corpus() if request.param == "odd" else []
