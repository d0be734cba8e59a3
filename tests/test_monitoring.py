from datetime import datetime

from caderneta.monitoring import jobs
from tests.support import assert_same_rows, collect_sorted_rows, write_inputs

BASELINE = datetime(2024, 1, 1)
CURRENT = datetime(2025, 2, 1)


def make_score_row(
    score_id: int, scored_at: datetime, model: str = "champion", **fields
) -> dict:
    return {"score_id": score_id, "model_name": model, "scored_at": scored_at, **fields}


def test_promotes_better_challenger_and_records_decision(
    spark, tmp_path, out_dir, store
):
    score_rows = [
        make_score_row(n, CURRENT, loan_id=n, score=0.5, outcome=n) for n in range(1, 6)
    ]
    score_rows += [
        make_score_row(10 + n, CURRENT, "challenger", loan_id=n, score=n / 5, outcome=1)
        for n in range(1, 6)
    ]
    jobs.champion_challenger(
        spark, write_inputs(tmp_path, model_scores=score_rows), out_dir
    )
    assert collect_sorted_rows(store.read("promotion_decision")) == [
        (5, 2, 0.5, 1.0, "promote")
    ]


def test_alert_table_contains_only_alerting_windows(spark, tiny_dir, out_dir, store):
    windows = jobs.sliding_performance_alerts(spark, tiny_dir, out_dir)
    assert collect_sorted_rows(windows.select("alert").distinct()) == [
        (False,),
        (True,),
    ]
    assert_same_rows(
        store.read("performance_alerts"), windows.filter("alert").drop("alert")
    )
