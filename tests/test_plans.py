"""Plan shape: the measures run without Python evaluation and scan the source once, however
many columns are profiled."""

import os

import pytest

from tableparity.operators import measures
from tableparity.operators.cells import value_counts
from tableparity.sources.columns import schema_columns


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table", ["freight_prod", "lineitem"])
def test_one_scan_and_no_python(spark, sf001, table):
    df = spark.read.parquet(os.path.join(sf001, f"{table}.parquet"))
    specs = schema_columns(df)
    for plan in (physical(value_counts(df, specs, 3)), physical(measures.fingerprints(df, specs)),
                 physical(measures.null_counts(df, specs))):
        assert plan.count("FileScan") == 1
        assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_profiled_columns(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "freight_prod.parquet"))
    plan = physical(value_counts(df, schema_columns(df), 3))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "tags" not in schema and "dims" not in schema and "shipment_id" in schema
