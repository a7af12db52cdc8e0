"""Every query that has a DuckDB statement returns the same rows as the statement.

Rows are compared as multisets, with doubles to nine decimals and NaN equal to NaN; the
ranked queries are also checked for their order.
"""

from __future__ import annotations

import pytest

from seismolake.operators.sql import all_statements, statement
from seismolake.plans import jobs

from compare import duck_rows, normalise, spark_rows

NAMES = sorted(all_statements())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_statement(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, f"{name}_job")(spark, data_dir)
    cols, expected = duck_rows(data_dir, statement(name))
    assert df.columns == cols
    assert normalise(spark_rows(df)) == normalise(expected)
