import pytest


@pytest.fixture(scope="session")
def rows(spark):
    """Build a small table: ``rows("id long, text string", (1, "a"), ...)``."""
    return lambda schema, *data: spark.createDataFrame(list(data), schema)
