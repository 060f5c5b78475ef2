"""Prediction log appends: ids, retry safety and compaction."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from sceneflow.sources import prediction_log as P


def _scored(spark, n, status=200):
    t0 = dt.datetime(2024, 6, 1)
    rows = [
        (f"r-{i:03d}", t0 + dt.timedelta(seconds=i // 2), "model_cnn.h5", status if i % 5 else 422, i % 6, 0.5)
        for i in range(n)
    ]
    return spark.createDataFrame(
        rows, "request_id string, received_at timestamp_ntz, model_name string, status int, prediction int, confidence double"
    )


def test_append_is_retry_safe_and_ids_follow_arrival(spark, tmp_path):
    path = f"file:{tmp_path}/log"
    old = spark.createDataFrame(
        [(5, '{"model": "x"}', 1, 0.3, dt.datetime(2024, 1, 1)), (9, None, 2, 0.4, None)],
        P.LOG_SCHEMA,
    )
    P.seed_log(old, path)
    batch = _scored(spark, 40)
    P.append_predictions(spark, batch, path, "b1")
    first = P.load_log(spark, path).collect()
    P.append_predictions(spark, batch, path, "b1")
    again = P.load_log(spark, path).collect()
    assert sorted(first) == sorted(again)
    new = [r for r in again if r.id not in (5, 9)]
    assert len(new) == 32
    assert len({r.id for r in new}) == 32 and min(r.id for r in new) >= 10
    ordered = sorted(new, key=lambda r: r.created_at)
    ids = [r.id for r in ordered]
    assert all(ids[i] <= ids[i + 1] or ordered[i].created_at == ordered[i + 1].created_at for i in range(len(ids) - 1))
    read = P.read_predictions(P.load_log(spark, path))
    assert read.where(F.col("id") >= 10).select("model_name").distinct().collect()[0][0] == "model_cnn.h5"


def test_missing_log_reads_empty_and_compaction_dedupes(spark, tmp_path):
    assert P.load_log(spark, f"file:{tmp_path}/none").count() == 0
    rows = [(1, "{}", 0, 0.1, None), (1, "{}", 0, 0.1, None), (2, None, 1, 0.2, dt.datetime(2024, 1, 1))]
    path = f"file:{tmp_path}/log"
    P.seed_log(spark.createDataFrame(rows, P.LOG_SCHEMA), path)
    for _ in range(2):
        P.compact_log(spark, path)
        assert sorted(r.id for r in P.load_log(spark, path).collect()) == [1, 2]


def test_replay_on_another_day_adds_no_rows_and_compaction_can_be_appended_to(spark, tmp_path):
    path = f"file:{tmp_path}/log"

    def scored(day):
        rows = [("r1", "m", 200, 1, 0.5, day), ("r2", "m", 200, 2, 0.6, day)]
        kinds = "request_id string, model_name string, status int, prediction int, confidence double, received_at timestamp_ntz"
        return spark.createDataFrame(rows, kinds)

    P.append_predictions(spark, scored(dt.datetime(2024, 1, 1, 23)), path, "a-0")
    P.append_predictions(spark, scored(dt.datetime(2024, 1, 1, 23)), path, "b-0")
    P.append_predictions(spark, scored(dt.datetime(2024, 1, 2, 1)), path, "a-0")
    assert P.load_log(spark, path).count() == 4
    P.compact_log(spark, path)
    assert P.load_log(spark, path).count() == 4
    P.append_predictions(spark, scored(dt.datetime(2024, 1, 3)), path, "a-0")
    P.append_predictions(spark, scored(dt.datetime(2024, 1, 3)), path, "a-1")
    log = P.load_log(spark, path)
    assert log.count() == 6 and log.select("id").distinct().count() == 6


def test_utc_timestamp_does_not_move_with_the_session_zone(spark):
    from sceneflow.functions.columns import utc_timestamp

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        at = dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc)
        assert spark.range(1).select(utc_timestamp(at)).first()[0] == dt.datetime(2024, 1, 1, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_first_batch_without_accepted_rows_does_no_harm(spark, tmp_path):
    path = f"file:{tmp_path}/log"
    assert P.append_predictions(spark, _scored(spark, 10, status=503).where("status != 200"), path, "quiet").count() == 0
    assert P.load_log(spark, path).count() == 0
    assert P.append_predictions(spark, _scored(spark, 10), path, "next").count() == 8
    assert P.load_log(spark, path).count() == 8


def test_writers_at_the_same_time_get_ids_of_their_own(spark, tmp_path):
    path = f"file:{tmp_path}/log"
    old = spark.createDataFrame([(P.ID_BLOCK + 5, "{}", 1, 0.3, None)], P.LOG_SCHEMA)
    old.write.parquet(f"{path}/batch=old/day=__HIVE_DEFAULT_PARTITION__")  # written without marker files
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda i: P.append_predictions(spark, _scored(spark, 20), path, f"w{i}"), range(6)))
    ids = [r.id for r in P.load_log(spark, path).collect()]
    assert len(ids) == len(set(ids)) == 6 * 16 + 1 and min(ids) == P.ID_BLOCK + 5


def test_an_append_does_not_read_old_rows(spark, tmp_path, monkeypatch):
    path = f"file:{tmp_path}/log"
    P.seed_log(spark.createDataFrame([(7, "{}", 1, 0.3, None)], P.LOG_SCHEMA), path)
    monkeypatch.setattr(P, "max_log_id", lambda *_: pytest.fail("read the log"))
    assert P.append_predictions(spark, _scored(spark, 5), path, "b").agg(F.min("id")).first()[0] > 7


def test_a_batch_that_broke_off_is_written_anew(spark, tmp_path):
    path = f"file:{tmp_path}/log"
    P.append_predictions(spark, _scored(spark, 20), path, "b")
    (tmp_path / "log/batch=b/_SUCCESS").unlink()
    P.append_predictions(spark, _scored(spark, 10), path, "b")
    assert P.load_log(spark, path).count() == 8


def test_of_two_compactions_only_one_counts(spark, tmp_path, monkeypatch):
    path = f"file:{tmp_path}/log"
    P.seed_log(spark.createDataFrame([(1, "{}", 1, 0.3, None)] * 3, P.LOG_SCHEMA), path)
    write = P._write_batch

    def interrupted(*args):
        monkeypatch.setattr(P, "_write_batch", write)
        P.compact_log(spark, path)
        write(*args)

    monkeypatch.setattr(P, "_write_batch", interrupted)
    with pytest.raises(RuntimeError, match="another compaction"):
        P.compact_log(spark, path)
    assert P.load_log(spark, path).count() == 1
