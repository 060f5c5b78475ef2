"""Counts, views and reports over a few made-up rows, with expected values worked out by hand."""

import datetime as dt
import math

import pytest
from sceneflow.operators import images as I
from sceneflow.operators import log_reports as R
from sceneflow.plans import jobs
from sceneflow.session import new_scratch
from sceneflow.sources import model_store as M

IMAGES = [
    # image_id, split, label, valid, height, width, channels, data
    ("a", "train", "Sea", True, 1, 1, 3, bytes([3, 2, 1])),
    ("b", "train", "Sea", True, 2, 1, 1, bytes([7, 7])),
    ("c", "train", "Hill", True, 1, 3, 3, bytes(9)),
    ("d", "train", "Hill", False, None, None, None, None),
    ("e", "test", "Fog", True, 1, 1, 4, bytes([10, 20, 30, 255])),
    ("f", "uploads", None, False, None, None, None, None),
]
KINDS = "image_id string, split string, label_txt string, valid boolean, height int, width int, n_channels int, data binary"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def images(spark):
    return spark.createDataFrame(IMAGES, KINDS)


def test_image_counts(images):
    assert [tuple(r) for r in I.class_counts(images).collect()] == [("Sea", 2), ("Hill", 1)]
    assert [tuple(r) for r in I.class_counts(images, "test").collect()] == [("Fog", 1)]
    assert rows(I.total_count(images)) == [("test", 1), ("train", 3), ("uploads", 0)]


def test_file_types_go_by_the_name(spark):
    paths = ["x/a.PNG", "x/b.jpeg", "x/png", "x/c.png.txt", "x.jpg/d", "C:\\x\\e.Jpg", "x/.png"]
    found = I.filter_image_types(spark.createDataFrame([(p,) for p in paths], "path string"))
    assert rows(found) == [("C:\\x\\e.Jpg", "jpg"), ("x/.png", "png"), ("x/a.PNG", "png"), ("x/b.jpeg", "jpeg")]


def test_image_profile_reads_layouts(spark, images):
    # Only the colour type in the header tells gray with alpha (4) from gray.
    png = b"\x89PNG\r\n\x1a\n" + bytes(17)
    files = spark.createDataFrame([("a", png + b"\x02"), ("b", png + b"\x04"), ("c", b"\xff\xd8"), ("e", png + b"\x06")], "path string, content binary")
    found = I.image_profile(files, images.withColumnRenamed("image_id", "path"))
    assert rows(found) == [
        ("test", "Fog", 1, 1, 1, 1, 1, 0, 1, 0, 0), ("train", "Hill", 1, 1, 1, 3, 3, 1, 0, 0, 0), ("train", "Sea", 2, 1, 2, 1, 1, 1, 0, 0, 1)
    ]


def test_pixel_checksums_weigh_bytes_by_position(spark, images):
    index = spark.createDataFrame([(0, "Sea"), (1, "Hill")], "label int, label_txt string")
    # Stored as blue, green, red: image a is (1, 2, 3), b is gray 7.
    assert rows(I.class_pixel_checksums(images, index, size=1)) == [(0, "Sea", 2, 1 + 4 + 9 + 7 * (1 + 2 + 3)), (1, "Hill", 1, 0)]


def test_log_quantiles_and_distinct_models(spark):
    day, other = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
    log = [("a", day, c / 10) for c in range(1, 6)] + [("b", day, 0.5), (None, day, 0.25), ("a", other, 0.1), ("c", None, 0.9)]
    frame = spark.createDataFrame(log, "model_name string, day date, confidence double")
    found = {r.model_name: tuple(r)[1:] for r in R.confidence_quantiles(frame).collect()}
    assert found == {"a": (6, 0.1, 0.2, 0.4), "b": (1, 0.5, 0.5, 0.5), None: (1, 0.25, 0.25, 0.25), "c": (1, 0.9, 0.9, 0.9)}
    assert rows(R.distinct_models_per_day(frame)) == [(day, 2), (other, 1)]


def test_request_reports(spark):
    """A model whose two outputs are 0 and the first feature times ln 3."""
    folder, at = new_scratch(spark, "service"), dt.datetime(2024, 5, 1)
    weights = [0.0, math.log(3)] + [0.0] * 4 + [0.0, 0.0]
    M.model_row(spark, "model_cnn.h5", "mlp", 1, [3, 2], ["Sea"], weights, {}, at).write.parquet(f"{folder}/model_store.parquet")
    asked = [("r1", [1.0, 0.0, 0.0], None), ("r2", [0.0, 5.0, 5.0], "model_cnn.h5"), ("r3", [1.0], None), ("r4", [1.0, 0.0, 0.0], "other")]
    requests = spark.createDataFrame([(*r, at) for r in asked], "request_id string, features array<double>, model_name string, received_at timestamp_ntz")
    requests.write.parquet(f"{folder}/feature_requests.parquet")

    found = [(r.request_id, r.k, r.class_name, round(r.probability, 12)) for r in jobs.class_probabilities_job(spark, folder).collect()]
    assert sorted(found) == [("r1", 0, "Sea", 0.25), ("r1", 1, "1", 0.75), ("r2", 0, "Sea", 0.5), ("r2", 1, "1", 0.5)]
    assert rows(jobs.request_status_summary_job(spark, folder)) == [("model_cnn.h5", 200, 2), ("model_cnn.h5", 422, 1), ("other", 503, 1)]
    twice = {r.request_id: r.confidence for r in jobs.double_softmax_scores_job(spark, folder).collect()}
    assert twice == {"r1": pytest.approx(1 / (1 + math.exp(-0.5))), "r2": 0.5}
