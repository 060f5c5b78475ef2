"""Bringing prepared tables up to date, on a folder of small images drawn here."""

import os
import struct
import zlib

import pytest

from sceneflow.plans import dataset as D
from sceneflow.session import new_scratch
from sceneflow.sources.files import list_files, read_images, scan_files, with_path_columns


def png(level):
    """A gray 2 x 2 PNG file."""
    parts = [(b"IHDR", struct.pack(">IIBBBBB", 2, 2, 8, 0, 0, 0, 0)), (b"IDAT", zlib.compress(bytes([0, level, level] * 2))), (b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(struct.pack(">I", len(d)) + n + d + struct.pack(">I", zlib.crc32(n + d)) for n, d in parts)


def put(root, name, content):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(content)


@pytest.mark.parametrize("picked_files", [D.MAX_PICKED_FILES, 1])  # changed files opened, or the whole folder read
def test_only_changed_images_are_prepared_again(spark, tmp_path, monkeypatch, picked_files):
    monkeypatch.setattr(D, "MAX_PICKED_FILES", picked_files)
    root, opened = str(tmp_path), []
    for i in range(3):
        put(root, f"train/Sea/{i}.png", png(10 + i))
        put(root, f"train/Hill [x]{{a,b}}*?/{i} é+%.png", png(100 + i))
    put(root, "test/Sea/cut.png", png(50)[:30])  # made-up damage: a transfer that was cut off
    put(root, "test/Sea/note.txt", b"no image")
    put(root, "uploads/2024-01-01/u.png", png(1))

    def refresh(previous=None, **settings):
        def read(changed):
            opened.append({r.path.rsplit("/", 1)[1] for r in changed.collect()})
            return D.read_changed_images(spark, root, changed)

        target = new_scratch(spark, "prepared")
        files = list_files(scan_files(spark, root), repeated=False)
        found = D.refresh_dataset(files, read, target, previous, **{"size": 2, **settings}).collect()
        full = D.prepare(with_path_columns(read_images(spark, root)), 2).collect()
        assert sorted(tuple(r)[:5] for r in found) == sorted(map(tuple, full))
        return target, {r.image_id.removeprefix(f"file:{root}/"): r for r in found}

    first, rows = refresh()
    assert len(rows) == 6 and {r.change for r in rows.values()} == {"added"}
    assert rows["train/Sea/0.png"].label == 1.0

    put(root, "train/Sea/0.png", png(11))  # as long as before
    put(root, "train/Sea/new.png", png(10))
    put(root, "test/Sea/cut.png", png(50))
    os.remove(f"{root}/train/Hill [x]{{a,b}}*?/1 é+%.png")
    second, rows = refresh(first)
    assert opened[-1] == {"0.png", "new.png", "cut.png"}
    changes = {n: r.change for n, r in rows.items()}
    assert {n: c for n, c in changes.items() if c != "kept"} == {"train/Sea/0.png": "replaced", "test/Sea/cut.png": "replaced", "train/Sea/new.png": "added"}
    assert len(rows) == 7 and rows["train/Sea/1.png"].label == 0.0  # now the larger class
    assert rows["train/Sea/0.png"].features == [11 / 255] * 12

    _, again = refresh(second)
    assert {r.change for r in again.values()} == {"kept"} and opened[-1] == set()
    assert {n: tuple(r)[:5] for n, r in again.items()} == {n: tuple(r)[:5] for n, r in rows.items()}
    with pytest.raises(ValueError, match="was prepared with"):
        refresh(second, alpha="drop")


@pytest.mark.parametrize("picked_files", [D.MAX_PICKED_FILES, 1])
@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_many_changed_files_are_found_in_one_listing(spark, tmp_path, monkeypatch, picked_files, scheme):
    monkeypatch.setattr(D, "MAX_PICKED_FILES", picked_files)
    root = str(tmp_path)
    for i in range(80):
        put(root, f"train/Sea/{i}.png", png(i))
    changed = spark.createDataFrame([(f"{scheme}{root}/train/Sea/{i}.png",) for i in range(40)], "path string")
    images = D.read_changed_images(spark, root, changed)
    found = images.select("path", "data").collect()
    assert sorted(r.data[0] for r in found) == list(range(40))
    # One given file after the other would be a root of its own in the scan, each with a task to list it.
    scan = images._jdf.queryExecution().analyzed().collectLeaves().apply(0)
    assert scan.relation().location().rootPaths().size() == 1
