import pytest

from tests.llm.support import documents


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])
