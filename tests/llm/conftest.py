import pytest
from pyspark.sql import DataFrame, SparkSession

from odograph.llm.corpus import read_documents
from odograph.storage.scratch import materialize
from tests.llm.made_up import documents, make_edge_case_rows, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return materialize(with_clashing_columns(documents(spark, make_edge_case_rows())))


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def any_docs(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    sample_dir: str,
    odd_docs: DataFrame,
) -> DataFrame:
    """Run a test on the sample corpus, an edge-case corpus with conflicting column names, and an empty corpus."""
    return {
        "sample": read_documents(spark, sample_dir),
        "odd": odd_docs,
        "empty": documents(spark, []),
    }[request.param]
