import pytest

from stagelake.llm import grouping
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture
def without_broadcasts(monkeypatch, configure):
    """Disable broadcast joins so that every lookup uses the plan for large tables."""
    monkeypatch.setattr(grouping, "LOOKUP_BROADCAST_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
