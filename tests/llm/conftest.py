import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import Doc, make_edge_case_docs


@pytest.fixture(scope="session")
def typical_docs(typical_data) -> list[Doc]:
    return [
        Doc(**row)
        for row in pq.read_table(f"{typical_data}/documents.parquet").to_pylist()
    ]


@pytest.fixture(scope="session")
def typical_labels(typical_data) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{typical_data}/labels.parquet").to_pylist()
    }


@pytest.fixture(params=["odd", "empty"])
def unusual_docs(request) -> list[Doc]:
    return make_edge_case_docs() if request.param == "odd" else []
