"""Image folders: listing rules, decoding and features, on PNGs written here."""

import os
import struct
import zlib

import numpy as np

from sceneflow.operators import images as I
from sceneflow.plans import dataset as D
from sceneflow.sources.files import list_files, read_images, scan_files, with_path_columns


def _png(img: np.ndarray) -> bytes:
    """Encode an 8-bit gray, gray+alpha, RGB or RGBA array as a PNG."""
    h, w, c = img.shape
    color = {1: 0, 2: 4, 3: 2, 4: 6}[c]

    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    raw = b"".join(b"\x00" + img[y].tobytes() for y in range(h))
    header = struct.pack(">IIBBBBB", w, h, 8, color, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def _tree(root):
    rng = np.random.default_rng(5)
    files = {
        "train/Sea/a.png": _png(rng.integers(0, 256, (9, 13, 3), dtype=np.uint8)),
        "train/Sea/b.PNG": _png(rng.integers(0, 256, (16, 16, 4), dtype=np.uint8)),
        "train/sea /c.jpg": _png(rng.integers(0, 256, (8, 8, 1), dtype=np.uint8)),
        "train/Street/night/d.png": _png(rng.integers(0, 256, (20, 10, 2), dtype=np.uint8)),
        "train/Sea/_skip.png": _png(rng.integers(0, 256, (8, 8, 3), dtype=np.uint8)),
        "train/Sea/.hidden.png": _png(rng.integers(0, 256, (8, 8, 3), dtype=np.uint8)),
        # A text file named like an image and a cut-off PNG, made up for the test.
        "test/Sea/notes.png": b"not an image",
        "test/Sea/cut.png": _png(rng.integers(0, 256, (12, 12, 3), dtype=np.uint8))[:40],
        "test/Forest/e.png": _png(rng.integers(0, 256, (10, 10, 3), dtype=np.uint8)),
        "uploads/2024-01-01/f.png": _png(rng.integers(0, 256, (10, 10, 3), dtype=np.uint8)),
    }
    for rel, data in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    return files


def test_listing_decoding_and_counts(spark, tmp_path):
    root = str(tmp_path / "images")
    _tree(root)
    files = list_files(scan_files(spark, f"file:{root}"))
    names = sorted(p.rsplit("/", 1)[1] for p in [r.path for r in files.collect()])
    assert names == ["a.png", "b.PNG", "c.jpg", "cut.png", "d.png", "e.png", "f.png", "notes.png"]
    images = with_path_columns(read_images(spark, f"file:{root}"))
    valid = {r.path.rsplit("/", 1)[1]: r.valid for r in images.collect()}
    assert valid["notes.png"] is False and valid["cut.png"] is False and valid["a.png"] is True
    counts = {r.split: (r.n_listed, r.n_decodable, r.n_dropped) for r in I.drop_undecodable_counts(images).collect()}
    assert counts == {"train": (4, 4, 0), "test": (3, 1, 2), "uploads": (1, 1, 0)}
    labels = {r.label_txt for r in I.path_labels(files).collect()}
    assert labels == {"Sea", "sea ", "night", "Forest"}


def test_features_follow_the_pixel_definition(spark, tmp_path):
    root = str(tmp_path / "images")
    files = _tree(root)
    images = with_path_columns(read_images(spark, f"file:{root}"))
    feats = {r.image_id.rsplit("/", 1)[1]: r.features for r in I.featurize(images, size=4).collect()}
    assert set(feats) == {"a.png", "b.PNG", "c.jpg", "d.png", "e.png"}
    rng = np.random.default_rng(5)
    a = rng.integers(0, 256, (9, 13, 3), dtype=np.uint8)
    expected = []
    for y in range(4):
        for x in range(4):
            sy, sx = ((2 * y + 1) * 9) // 8, ((2 * x + 1) * 13) // 8
            expected.extend(a[sy, sx] / 255.0)
    assert np.allclose(feats["a.png"], expected)
    assert len(files) == 10


def test_leaked_images_have_the_pixels_of_a_training_image(spark):
    a, b, c = b"\x01" * 12, b"\x02" * 12, b"\x03" * 12
    rows = [
        ("train/Sea/2.png", "train", "Sea", True, 2, 2, 3, a),
        ("train/Sea/1.jpg", "train", "Sea", True, 2, 2, 3, a),
        ("train/Sea/3.png", "train", "Sea", True, 2, 2, 3, b),
        ("train/Street/4.png", "train", "Street", True, 2, 2, 3, b),
        ("train/Sea/5.png", "train", "Sea", True, 4, 1, 3, c),
        ("train/Sea/6.png", "train", "Sea", False, None, None, None, None),
        ("test/Sea/7.png", "test", "Sea", True, 2, 2, 3, a),
        ("test/Sea/8.png", "test", "Sea", True, 2, 2, 3, a),
        ("test/Sea/9.png", "test", "Sea", True, 2, 2, 3, b),
        ("test/Sea/shape.png", "test", "Sea", True, 2, 2, 3, c),  # same bytes, other shape
        ("test/Sea/broken.png", "test", "Sea", False, None, None, None, None),
        ("uploads/10.png", "uploads", None, True, 2, 2, 3, a),
    ]
    schema = "image_id string, split string, label_txt string, valid boolean, height int, width int, n_channels int, data binary"
    got = I.leaked_test_images(spark.createDataFrame(rows, schema)).orderBy("image_id").collect()
    assert [tuple(r) for r in got] == [
        ("test/Sea/7.png", "Sea", 2, "train/Sea/1.jpg", True),
        ("test/Sea/8.png", "Sea", 2, "train/Sea/1.jpg", True),
        ("test/Sea/9.png", "Sea", 2, "train/Sea/3.png", False),
    ]


def test_small_images_are_decoded_many_in_a_task(spark, tmp_path):
    folder = tmp_path / "train" / "Sea"
    folder.mkdir(parents=True)
    shades = {f"{i:03d}": i % 256 for i in range(800)}
    for name, shade in shades.items():
        (folder / f"{name}.png").write_bytes(_png(np.full((2, 2, 1), shade, np.uint8)))
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    written = D.image_pixels(with_path_columns(read_images(spark, str(tmp_path))), 1, [("nearest", "black")])
    assert len(written.inputFiles()) <= spark.sparkContext.defaultParallelism + 1
    assert {r["image_id"][-7:-4]: r["pixels"][0][0] for r in written.collect()} == shades
    assert spark.conf.get("spark.sql.files.openCostInBytes") == before
