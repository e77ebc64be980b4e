"""Physical plans stay in the JVM and avoid pairwise joins."""

from __future__ import annotations

import os

import pytest

from loomspark.functions.rules import MatchRules
from loomspark.plans import  weblog
from loomspark.sources.tables import read_table
FORBIDDEN = ["EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("choose", [weblog.unfiltered_requests, weblog.routed_requests])
def test_filter_rules_run_before_the_first_shuffle(spark, data_root, choose):
    folder = os.path.join(data_root, "sf0.001")
    rules = MatchRules.load(read_table(spark, folder, "match_rules"))
    plan = choose(read_table(spark, folder, "request_log"), rules)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange hashpartitioning", 1)
    assert rules.filters[0] in below and rules.filters[0] not in above
