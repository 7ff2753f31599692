"""Physical plans: pruned scans, pushed filters, no Cartesian products, no Python in the flatten."""

import re
from ledgerline.plans import queries as q


def plan_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def scan_schemas(plan: str, table: str) -> list[str]:
    """ReadSchema of every scan of ``table`` in a formatted plan."""
    out = []
    for block in plan.split("\n\n"):
        if f"{table}.parquet]" in block:
            m = re.search(r"ReadSchema: (struct<.*>)", block)
            if m:
                out.append(m.group(1))
    return out


def test_flatten_plan(spark, sf001):
    plan = plan_text(q.flatten_transactions(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    for schema in scan_schemas(plan, "movimento"):
        assert "id:" not in schema.replace("id_cartao:", ""), schema
    for schema in scan_schemas(plan, "associado"):
        assert "email" not in schema
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def test_fact_is_never_the_broadcast_side(spark, sf001):
    plan = plan_text(q.flatten_transactions(spark, sf001))
    for block in plan.split("\n\n"):
        if "BroadcastExchange" in block and "Input" in block:
            assert "m__vlr_transacao" not in block, block


def test_audit_scans_only_audited_columns(spark, sf001):
    plan = plan_text(q.check_not_null(spark, sf001))
    for schema in scan_schemas(plan, "movimento"):
        assert "des_transacao" not in schema and "id:" not in schema.replace("id_cartao:", "")
    assert "EvalPython" not in plan


def test_checks_share_one_grouping(spark, sf001):
    plan = plan_text(q.flat_view_checks(spark, sf001))
    scans = re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)
    assert len(scans) == 4, plan
