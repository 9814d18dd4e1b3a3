from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """A function that makes documents; columns that operators don't read have names that they use inside."""
    def make(rows):
        rows = [(*r, *[None] * (4 - len(r))) for r in rows]
        return spark.createDataFrame([(*r, i, "x") for i, r in enumerate(rows)],
                                     "doc_id long, text string, source string, lang string, id long, node string")
    return make
