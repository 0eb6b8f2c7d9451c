"""Job-definition and run-history reports against reference SQL and brute force."""

from __future__ import annotations

from collections import deque

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck_rows
from tideload.operators.graph import downstream_closure, load_levels
from tideload.plans import failure_model, run_reports
from tideload.session import run_dir


@pytest.mark.parametrize("query,sql", [
    (run_reports.run_history_summary, run_reports.RUN_HISTORY_SUMMARY_SQL),
    (run_reports.stuck_runs_report, run_reports.STUCK_RUNS_REPORT_SQL),
    (run_reports.count_consistency_check, run_reports.COUNT_CONSISTENCY_CHECK_SQL),
    (run_reports.failed_runs_report, run_reports.FAILED_RUNS_REPORT_SQL),
    (run_reports.extract_volume_anomalies, run_reports.EXTRACT_VOLUME_ANOMALIES_SQL),
])
def test_against_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), sql, data_dir)


def _bfs(edges):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
    out = {}
    for start in {s for s, _ in edges}:
        seen, queue = {}, deque([(start, 0)])
        while queue:
            node, h = queue.popleft()
            for nxt in adj.get(node, ()):
                if nxt not in seen:
                    seen[nxt] = h + 1
                    queue.append((nxt, h + 1))
        for node, h in seen.items():
            out[(start, node)] = h
    return out


def _levels(edges):
    nodes = {n for e in edges for n in e}
    preds = {n: {s for s, d in edges if d == n} for n in nodes}
    level = {n: 0 for n in nodes if not preds[n]}
    changed = True
    while changed:
        changed = False
        for n in nodes:
            if n not in level and preds[n] and all(p in level for p in preds[n]):
                level[n] = 1 + max(level[p] for p in preds[n])
                changed = True
    return {n: level.get(n) for n in nodes}


EDGES = [("a", "b"), ("b", "c"), ("a", "c"), ("c", "d"), ("e", "e"), ("e", "f"), ("g", "h"),
         ("h", "g"), ("h", "i"), ("x", "i")]


def test_closure_and_levels_brute_force(spark):
    edges = spark.createDataFrame(EDGES, "src string, dst string")
    got = {(r.src, r.dst): r.hops for r in downstream_closure(edges, run_dir(spark, "t-closure")).collect()}
    assert got == _bfs(EDGES)
    levels = {r.table_name: r.level for r in load_levels(edges, run_dir(spark, "t-levels")).collect()}
    assert levels == _levels(EDGES)


def test_duration_percentiles_within_one_percent(spark, data_dir):
    exact = {}
    for dag, d in duck_rows("SELECT dag_id, epoch(end_tm) - epoch(start_tm) FROM run_history "
                            "WHERE end_tm IS NOT NULL", data_dir):
        exact.setdefault(dag, []).append(d)
    for r in run_reports.run_duration_percentiles(spark, data_dir).collect():
        values = sorted(exact[r.dag_id])
        n = len(values)
        assert r.runs == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            rank = -(-int(q * n * 1000000) // 1000000)
            allowed = {values[i - 1] for i in range(max(1, rank - max(1, n // 100)), min(n, rank + max(1, n // 100)) + 1)}
            assert any(abs(got - v) < 1e-6 for v in allowed)


def test_failure_model_ranks_failures_higher(spark, data_dir):
    big = data_dir.replace("sf0.01", "sf0.1")
    scores = failure_model.run_failure_model(spark, big)
    labels = spark.read.parquet(f"{big}/run_history.parquet").select(
        "run_hist_id", (F.col("status") == "FAILED").cast("double").alias("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="fail_score", labelCol="label") \
        .evaluate(scores.join(labels, "run_hist_id"))
    assert auc >= 0.70
