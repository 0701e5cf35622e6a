"""The enrichment plans stay inside the JVM and never pair rows."""

import pytest

from clearwell.plans import accounts, interchange
from clearwell.sources.tables import Tables
from tests.helpers import data_dir


@pytest.mark.parametrize("job", [accounts.assigned_rows, interchange.interchange_rows])
def test_no_python_udf_or_cartesian_product(spark, job):
    plan = job(Tables(spark, data_dir("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_prunes_columns(spark):
    df = accounts.classify_transactions(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "numtar_p02_raw" not in plan
