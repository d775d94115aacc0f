import pytest

from mise.llm.common import prepare_workers


@pytest.fixture(autouse=True)
def package_on_workers(spark):
    prepare_workers(spark)


@pytest.fixture()
def odd_docs(spark):
    """Made-up texts: null, empty, very long, repeated, without id, with clashing columns."""
    prose = "The old mill by the river grinds corn for the whole village every autumn morning. " * 2
    rows = [(1, prose, "a"), (2, None, None), (3, "", "b"), (4, "word and more words. " * 9000, "c"),
            (5, prose, "a"), (None, "tiny", "d"), (7, "  two  spaces \n\n and\tlines éß ", "e")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, _report string").selectExpr(
        "doc_id", "text", "_report", "doc_id AS n_words", "text AS language")
