import pytest

from pedalcast.llm import frames
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return with_conflicting_columns(create_documents_df(spark, []))


@pytest.fixture
def shuffled_joins(no_broadcasts, monkeypatch):
    """Force every join onto the code path for tables that are too large to broadcast."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
