"""Query plan tests for operators that must run entirely in the JVM."""

import re

import pytest

from rollbook.llm import queries
from tests.comparing import get_query_plan


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.document_shards, queries.source_mix]
)
def test_plans_have_no_python_operators_or_cross_joins(
    spark, sample, written_plans, query
):
    result_df = query(spark, sample)
    plans = "\n".join([*written_plans, get_query_plan(result_df)])
    assert not re.search(
        "EvalPython|InPandas|InArrow|ExistingRDD|CartesianProduct|NestedLoop", plans
    )


def test_quality_verdicts_scans_two_columns_once_without_shuffle(spark, sample):
    plan = get_query_plan(queries.quality_verdicts(spark, sample))
    assert "Exchange" not in plan and re.findall("ReadSchema: (.*)", plan) == [
        "struct<doc_id:bigint,text:string>"
    ]
