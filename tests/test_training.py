"""Preparation and training on images and feature rows built here."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sceneflow.plans import dataset as D
from sceneflow.session import new_scratch

IMAGE_SCHEMA = (
    "image_id string, split string, label_txt string, valid boolean, "
    "height int, width int, n_channels int, data binary"
)


def _images(spark, per_class=12):
    """Dark and bright 2 x 2 images, one broken file and one test class that train lacks."""
    rows = []
    for label, level in (("Dark", 20), ("Bright", 220)):
        for i in range(per_class):
            rows.append((f"train/{label}/{i:02d}.png", "train", label, True, 2, 2, 3, bytes([level + i] * 12)))
    rows.append(("train/Dark/broken.png", "train", "Dark", False, -1, -1, -1, b""))
    rows.append(("test/Dark/0.png", "test", "Dark", True, 2, 2, 3, bytes([25] * 12)))
    rows.append(("test/Fog/0.png", "test", "Fog", True, 2, 2, 3, bytes([90] * 12)))
    return spark.createDataFrame(rows, IMAGE_SCHEMA)


def _noise(spark, n=60, seed=1):
    rng = np.random.default_rng(seed)
    rows = [(f"i{i}", "val" if i % 4 == 0 else "train", int(rng.integers(2)), rng.normal(size=12).tolist()) for i in range(n)]
    return spark.createDataFrame(rows, "image_id string, split string, label int, features array<double>")


def test_prepared_tables_hold_features_labels_and_counts(spark):
    target = new_scratch(spark, "prepared")
    report = D.prepare_and_write(_images(spark), target, size=2, on_unseen="null")
    rows = {r.image_id: r for r in D.read_prepared(spark, target, report).collect()}
    assert len(rows) == 26 and "train/Dark/broken.png" not in rows
    assert rows["train/Dark/03.png"].features == [23 / 255] * 12
    assert rows["test/Fog/0.png"].label is None
    # Equal counts: the index goes by name.
    assert {rows[f"train/{c}/00.png"].label for c in ("Bright",)} == {0.0} and rows["test/Dark/0.png"].label == 1.0
    assert {r["label_txt"]: (r["n_raw"], r["n_kept"]) for r in report["class_counts"]} == {"Dark": (13, 12), "Bright": (12, 12)}
    with pytest.raises(ValueError, match="Fog"):
        D.prepare_and_write(_images(spark), new_scratch(spark, "prepared"), size=2)


def test_feature_lists_are_written_without_a_group_for_each_value(spark, tmp_path):
    key = "spark.sql.parquet.writeLegacyFormat"
    before, target = spark.conf.get(key), str(tmp_path / "features")
    rows = D.prepare(_images(spark), size=2, on_unseen="null")
    D.write_features(rows, f"file:{target}")
    assert spark.conf.get(key) == before
    stored = pq.ParquetFile(next((tmp_path / "features" / "split=train").glob("*.parquet"))).schema
    assert stored.column(stored.names.index("array")).path == "features.array"
    assert sorted(map(tuple, D.read_features(spark, f"file:{target}").collect())) == sorted(map(tuple, rows.collect()))


def test_files_that_are_no_images_become_black_ones(spark):
    png, jpeg = b"\x89PNG\r\n\x1a\n", b"\xff\xd8"
    # Contents made up for this test; none of these files can be decoded.
    contents = {"note.png": b"just text", "cut.png": png + b"\x00", "cut.jpg": jpeg + b"\xe0", "header.gif": b"GIF89a", "tiny": b"\x89"}
    names = [(f"{split}/{label}/{n}", split, label) for split, label in (("train", "Dark"), ("test", "Fog")) for n in contents]
    broken = spark.createDataFrame([(*n, False, None, None, None, None) for n in names], IMAGE_SCHEMA)
    files = spark.createDataFrame(
        [(*n, contents[n[0].rsplit("/", 1)[1]]) for n in names], "image_id string, split string, label_txt string, content binary"
    )
    images, target = _images(spark).unionByName(broken), new_scratch(spark, "prepared")
    # The file that _images calls broken is not listed here, so nothing tells what it is.
    report = D.prepare_and_write(images, target, size=2, on_unseen="null", on_invalid="black", files=files)
    rows = {r.image_id: r for r in D.read_prepared(spark, target, report).collect()}
    black = {i for i, r in rows.items() if r.features == [0.0] * 12}
    assert black == {f"{folder}/{n}" for folder in ("train/Dark", "test/Fog") for n in ("note.png", "header.gif", "tiny")}
    assert {r["split"]: r["n_black"] for r in report["black"]} == {"train": 3, "test": 3}
    # Three black images more make Dark the larger class.
    assert rows["train/Dark/00.png"].label == 0.0 and rows["train/Bright/00.png"].label == 1.0
    plain = new_scratch(spark, "prepared")
    D.prepare_and_write(images, plain, size=2, on_unseen="null")
    kept = D.read_features(spark, f"{plain}/features", ["image_id", "features"]).collect()
    assert {r.image_id: r.features for r in kept} == {i: r.features for i, r in rows.items() if i not in black}
    assert D.read_features(spark, f"{plain}/features", ["label"]).columns == ["label"]
