"""Scan history over many ranges of time against a plain walk, on made-up results."""

from __future__ import annotations

import datetime as dt
import random

from shelfcheck.plans.runlog import scan_results_history


def test_history_equals_a_plain_walk_over_the_results(spark, many_ranges):
    source = random.Random(4)
    checks = {("orders", "always fails"): ["fail"], ("orders", "mixed"): ["fail", "fail", "fail", "pass", "not_evaluated", None],
              ("orders", None): ["fail", "fail", "pass"], (None, "mixed"): ["pass"], ("stocks", "once"): ["fail"]}
    rows, expected = [], {}
    for (dataset, check), outcomes in checks.items():
        previous, streak = None, 0
        for scan in range(1 if check == "once" else 150):
            number, value, outcome = len(rows), source.choice([None, None, float(scan)]), source.choice(outcomes)
            at = dt.datetime(2024, 1, 1) + dt.timedelta(hours=scan // 3) if scan > 2 else None
            rows.append((number, "run", dataset, check, at, value, outcome, "quality_scan"))
            streak = streak + 1 if outcome == "fail" else 0
            expected[number] = (previous, None if None in (value, previous) else value - previous, streak)
            previous = previous if value is None else value
    table = spark.createDataFrame(source.sample(rows, len(rows)) + rows[:40] + [(9999, "run", "orders", "mixed", None, 1.0, "fail", "staging_gate")],
                                  "result_id long, run_id string, dataset string, check_name string, scanned_at timestamp_ntz, "
                                  "value double, outcome string, asset_key string")
    found = scan_results_history(table).collect()
    assert len(found) == len(rows)
    assert {r.result_id: (r.previous_value, r.change, r.failing_scans) for r in found} == expected


def test_no_results_give_no_history(spark):
    assert scan_results_history(spark.createDataFrame([], "result_id long, run_id string, dataset string, check_name string, "
                                                          "scanned_at timestamp_ntz, value double, outcome string, asset_key string")).isEmpty()
