"""Training history cleaning and early stopping on rows built here."""

import datetime as dt

SCHEMA = "run_id bigint, model_name string, epoch int, loss double, accuracy double, val_loss double, val_accuracy double, logged_at timestamp_ntz"


def _epochs(spark, run_id, losses, start=dt.datetime(2024, 1, 1)):
    return [
        (run_id, "m.h5", e, 1.0, 0.5, v, 0.5, start + dt.timedelta(minutes=e))
        for e, v in enumerate(losses, start=1)
    ]


def test_confidence_drift_counts_and_means_per_model_day(spark):
    from sceneflow.operators.log_reports import confidence_drift

    rows = [
        (1, "a", 0, 0.2, dt.datetime(2024, 1, 1), dt.date(2024, 1, 1)),
        (2, "a", 0, 0.4, dt.datetime(2024, 1, 1, 5), dt.date(2024, 1, 1)),
        (3, None, 1, 0.9, dt.datetime(2024, 1, 2), dt.date(2024, 1, 2)),
        (4, "a", 1, 0.9, None, None),
    ]
    log = spark.createDataFrame(rows, "id bigint, model_name string, prediction int, confidence double, created_at timestamp_ntz, day date")
    out = {(r.model_name, r.day): (r.n, round(r.mean_confidence, 9), r.q50) for r in confidence_drift(log).collect()}
    assert out == {("a", dt.date(2024, 1, 1)): (2, 0.3, 0.2), (None, dt.date(2024, 1, 2)): (1, 0.9, 0.9), ("a", None): (1, 0.9, 0.9)}
