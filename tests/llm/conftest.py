import pytest

from habitscore.llm.frames import ARROW_BATCH_BYTES
from tests.llm.corpus import DOCUMENTS_SCHEMA, frame, make_edge_case_documents


@pytest.fixture(scope="module", autouse=True)
def own_arrow_batch_size(spark):
    """Reset the session-wide Arrow batch size set by the text operators so that it does not leak into other tests."""
    yield
    spark.conf.unset(ARROW_BATCH_BYTES)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return frame(spark, make_edge_case_documents(), DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return frame(spark, [], DOCUMENTS_SCHEMA)
