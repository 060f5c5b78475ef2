"""Reports on the latest log rows, with expected values worked out by hand."""

import datetime as dt

import pytest

from sceneflow.operators import log_reports as R
from sceneflow.sources.prediction_log import LOG_SCHEMA


def _log(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    rows = [(1, "{}", 0, 0.5, day(1)), (2, "{}", 1, 0.6, day(3)), (3, "{}", 1, 0.28125, day(3)), (4, "{}", 9, 0.8, None)]
    return spark.createDataFrame(rows + [rows[2]] * 20 + [rows[1]] * 3, LOG_SCHEMA)


def test_latest_rows_count_once_however_often_they_are_repeated(spark):
    for limit, ids in ((0, []), (1, [3]), (2, [3, 2]), (3, [3, 2, 1]), (10, [3, 2, 1])):
        assert [r.id for r in R.recent_predictions(_log(spark), limit).collect()] == ids
    with pytest.raises(ValueError):
        R.recent_predictions(_log(spark), -1)


def test_histogram_of_the_latest_and_of_all(spark):
    names = ["Sea", "Forest"]
    counts = lambda limit: {r.classe: r.n for r in R.prediction_histogram(_log(spark), names, limit).collect()}
    assert counts(2) == {"Forest": 2} and counts(None) == {"Sea": 1, "Forest": 2, "9": 1}


def test_history_page(spark):
    (row,) = R.prediction_history_report(_log(spark), ["Sea", "Forest"], 1).collect()
    assert tuple(row) == (3, "Forest", 0.28125, "28.13%", dt.datetime(2024, 1, 3), "2024-01-03 00:00:00")


def test_the_log_is_not_shuffled_for_its_latest_rows(spark, capsys):
    R.recent_predictions(_log(spark).repartition(3).checkpoint(), 5).explain()
    plan = capsys.readouterr().out
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
