import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, table, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(table(spark, EDGE_CASE_DOCS).coalesce(2))


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [], "doc_id bigint, text string, source string")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")
