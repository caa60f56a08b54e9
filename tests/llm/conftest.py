import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def documents(spark):
    """Rows of (doc_id, text, source) as a table with columns that clash with names inside the operators."""

    def make(rows):
        rows = [(*r, "src")[:3] for r in rows]
        df = spark.createDataFrame(rows, "doc_id long, text string, source string")
        return df.selectExpr("*", "'x' AS n", "1 AS size", "2 AS hash", "3 AS copies", "'q' AS label", "'f' AS fingerprint")

    return make
