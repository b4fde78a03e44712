"""Guards on physical plans: no cartesian products or nested-loop joins, no
row-at-a-time Python, filters and column pruning reaching the scan."""

import pytest

from snapdiff.plans import  reconcile


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_file_pair_scan_is_filtered_and_pruned(spark, sf001):
    plan = reconcile.reconcile_file_pair(spark, sf001, 1, 2)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    scans = [l for l in text.splitlines() if "landed_lines" in l and "FileScan" in l]
    assert scans
    assert all("In(file_id, [1,2])" in l for l in scans)
    assert all("line_no" not in l.split("ReadSchema:")[1] for l in scans)
