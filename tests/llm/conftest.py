import pytest

from motionlake.session import create_inline_df
from tests.llm.corpora import DOCUMENT_SCHEMA


@pytest.fixture
def as_docs(spark):
    """Return a factory that builds a documents DataFrame from tuples, right-padded with nulls."""
    return lambda rows, schema=DOCUMENT_SCHEMA: create_inline_df(
        spark, rows, schema
    ).repartition(3)


@pytest.fixture(scope="session")
def recorded_docs(spark, recorded_dir):
    return spark.read.parquet(f"{recorded_dir}/documents.parquet").collect()
