"""Dataset preparation: labelled feature tables from train and test image folders.

The label index is fitted on kept train images only and applied to both
splits. Images are decoded once, to resized pixels in the shared folder. The label
index and all counts are taken from the list of what was decodable, and the pixels
then become features, written in one job and partitioned by split. The label
dictionary and the per-class counts are written beside the features. Writes overwrite
their target and leave the committer's ``_SUCCESS`` marker; a failed write raises.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sceneflow.operators import images as I
from sceneflow.operators import labels as L
from sceneflow.operators import splits as SP
from sceneflow.operators.pixels import packed_pixels, transform_images, treated_features
from sceneflow.session import broadcast_if_small, new_scratch, setting
from sceneflow.sources.files import decoding_images, is_png_or_jpeg, read_images, with_path_columns, without_scheme
from sceneflow.sources.shared_files import exists

FEATURE_COLUMNS = ["image_id", "split", "label_txt", "label", "features"]

# Readers hold at most one row group at a time, and a row of 150 x 150 pixels takes 540 KB.
ROWS_PER_GROUP = 64
# Files that a refresh picks by the hashes of their paths, which every task gets.
MAX_PICKED_FILES = 50_000


def image_list(images: DataFrame) -> DataFrame:
    """image_id, split, label_txt and valid of every image, written to the shared folder.

    Everything but the features can be worked out from it without decoding again.
    """
    path = new_scratch(images.sparkSession, "image-list")
    with decoding_images(images.sparkSession):
        images.select("image_id", "split", "label_txt", "valid").write.parquet(path)
    return images.sparkSession.read.parquet(path)


def image_pixels(
    images: DataFrame, size: int, treatments: list[tuple[str, str]], splits: tuple[str, ...] = I.LABELLED_SPLITS
) -> DataFrame:
    """The ``image_list`` of ``images`` with the ``packed_pixels`` of those in ``splits``, written to the shared folder."""
    path = new_scratch(images.sparkSession, "image-pixels")
    wanted = F.when(F.col("valid") & F.col("split").isin(*splits), F.col("data"))
    rows = packed_pixels(images.withColumn("data", wanted), ["image_id", "split", "label_txt", "valid"], size, treatments)
    with decoding_images(images.sparkSession):
        rows.write.option("parquet.block.row.count.limit", ROWS_PER_GROUP).parquet(path)
    return images.sparkSession.read.parquet(path)


def kept(images: DataFrame, split: str | None = None) -> DataFrame:
    """Listed, decodable images of train and test (or of one split)."""
    rows = I.decodable(images).where(F.col("split").isin(*I.LABELLED_SPLITS))
    return rows if split is None else rows.where(F.col("split") == split)


def label_index(images: DataFrame) -> DataFrame:
    """The train-fitted label dictionary (label, label_txt, nb_images)."""
    return L.fit_label_index(kept(images, "train"))


def check_labels(images: DataFrame, index: DataFrame, on_unseen: str) -> None:
    """Fail under 'error' when a kept test label is missing from the index."""
    if on_unseen not in ("error", "null"):
        raise ValueError("on_unseen must be 'error' or 'null'")
    if on_unseen == "error":
        L.encode_labels(kept(images).select("label_txt"), index, on_unseen="error")


def prepare(
    images: DataFrame,
    size: int = 150,
    on_unseen: str = "error",
    resample: str = "nearest",
    alpha: str = "black",
) -> DataFrame:
    """One row per kept image: image_id, split, label_txt, label (double), features."""
    pixels = image_pixels(images, size, [(resample, alpha)])
    return labelled_features(pixels, pixels.drop("pixels"), on_unseen)


def labelled_features(pixels: DataFrame, listed: DataFrame, on_unseen: str) -> DataFrame:
    """Feature rows of the kept images in ``pixels``, labelled by an index fitted on their list."""
    index = label_index(listed)
    check_labels(listed, index, on_unseen)
    lookup = broadcast_if_small(index.select("label_txt", F.col("label").cast("double").alias("label")))
    rows = kept(pixels).join(lookup, "label_txt", "left")
    return treated_features(rows, FEATURE_COLUMNS[:-1], [("", "")]).select(*FEATURE_COLUMNS)


def validation_split(
    images: DataFrame, fraction: float = 0.2, seed: int = 42, min_class_rows: int = 1
) -> DataFrame:
    """Seeded stratified split of kept train images, after dropping small classes."""
    listed = image_list(images)
    index = label_index(listed)
    small = index.where(F.col("nb_images") < min_class_rows).select("label_txt")
    train = kept(listed, "train").join(small, "label_txt", "left_anti")
    rows = L.encode_labels(train.select("image_id", "label_txt"), index, on_unseen="null")
    return SP.stratified_split(rows.select("image_id", "label"), fraction, seed)


def write_features(rows: DataFrame, target: str, num_files: int | None = None) -> None:
    """Overwrite ``target`` with feature rows, partitioned by split.

    Lists are written in Parquet's two-level form, which every reader knows. The three-level
    one opens a group for each value, which takes most of the time of a wide row.
    """
    out = rows.select(*FEATURE_COLUMNS)
    if num_files:
        out = out.repartition(int(num_files))
    writer = out.write.mode("overwrite").option("parquet.block.row.count.limit", ROWS_PER_GROUP)
    with setting(rows.sparkSession, "spark.sql.parquet.writeLegacyFormat", "true"):
        writer.partitionBy("split").parquet(target)


def read_features(spark: SparkSession, target: str, columns: list[str] | None = None) -> DataFrame:
    """The given columns (default: all) of every data file of a written feature table.

    Only these columns are read, so ``["label"]`` costs little. Missing or unfinished
    targets fail.
    """
    if not exists(spark, f"{target}/_SUCCESS"):
        raise FileNotFoundError(f"no completed feature table at {target}")
    return spark.read.parquet(target).select(*(columns or FEATURE_COLUMNS))


def with_black_images(pixels: DataFrame, files: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Turn listed files that are no images at all into decodable black ones.

    Such files start like neither a PNG nor a JPEG; broken ones of these kinds stay
    undecodable. Returns the ``image_pixels`` and their list, in which ``black`` marks
    the files that were turned.
    """
    listed = pixels.drop("pixels")
    other = files.where(F.col("split").isin(*I.LABELLED_SPLITS) & ~is_png_or_jpeg(F.col("content"))).select("image_id")
    black = listed.where("NOT valid").join(other, "image_id", "left_semi").select("image_id", F.lit(True).alias("black"))
    path = new_scratch(pixels.sparkSession, "image-list")
    marked = listed.join(black, "image_id", "left").withColumn("black", F.coalesce("black", F.lit(False)))
    with decoding_images(pixels.sparkSession):
        marked.withColumn("valid", F.col("valid") | F.col("black")).write.parquet(path)
    listed = pixels.sparkSession.read.parquet(path)
    turned = listed.where("black").select("image_id", "split", "label_txt", "valid", F.array(F.lit(bytes(size * size * 3))).alias("pixels"))
    return pixels.where("valid").unionByName(turned), listed


def prepare_and_write(
    images: DataFrame,
    target: str,
    size: int = 150,
    on_unseen: str = "error",
    resample: str = "nearest",
    alpha: str = "black",
    on_invalid: str = "drop",
    files: DataFrame | None = None,
) -> dict:
    """Prepare, write features, label dictionary and class statistics under ``target``.

    With ``on_invalid='black'``, files that are no images become black images, as in
    the tables that older models were trained on; ``files`` is then the raw listing of
    the same folder.

    Returns the small report the job prints: per-class counts before and
    after decoding (train), and dropped and black files per split.
    """
    if on_invalid not in ("drop", "black"):
        raise ValueError("on_invalid must be 'drop' or 'black'")
    if on_invalid == "black" and files is None:
        raise ValueError("on_invalid='black' needs the raw listing of the files")
    spark = images.sparkSession
    pixels = image_pixels(images, size, [(resample, alpha)])
    listed = pixels.drop("pixels")
    black = []
    if on_invalid == "black":
        pixels, listed = with_black_images(pixels, files, size)
        counts = listed.groupBy("split").agg(F.count_if("black").alias("n_black"))
        counts.coalesce(1).write.mode("overwrite").parquet(f"{target}/black")
        black = [r.asDict() for r in spark.read.parquet(f"{target}/black").collect()]
    index = label_index(listed)
    write_features(labelled_features(pixels, listed, on_unseen), f"{target}/features")
    index.coalesce(1).write.mode("overwrite").parquet(f"{target}/labels")
    stats = I.preprocess_stats(listed, "train")
    stats.coalesce(1).write.mode("overwrite").parquet(f"{target}/class_counts")
    dropped = I.drop_undecodable_counts(listed)
    dropped.coalesce(1).write.mode("overwrite").parquet(f"{target}/dropped")
    return {
        "features": f"{target}/features",
        "labels": f"{target}/labels",
        "class_counts": [r.asDict() for r in spark.read.parquet(f"{target}/class_counts").collect()],
        "dropped": [r.asDict() for r in spark.read.parquet(f"{target}/dropped").collect()],
        "black": black,
    }


def read_changed_images(spark: SparkSession, root: str, changed: DataFrame) -> DataFrame:
    """Decoded images of the files ``changed`` (path) under ``root``.

    The folder is listed as a whole, since Spark looks up files that are given one by one in
    a task each. Of up to ``MAX_PICKED_FILES`` changed files only these are opened. For more,
    all files are read, which costs time but gives the same rows. Paths may come with or
    without the scheme of their file system.
    """
    changed = changed.select(without_scheme("path").alias("inner_path"))
    hashes = [r[0] for r in changed.select(F.xxhash64("inner_path")).limit(MAX_PICKED_FILES + 1).collect()]
    if not hashes:
        return with_path_columns(read_images(spark, root)).where("false")
    images = read_images(spark, root, hashes if len(hashes) <= MAX_PICKED_FILES else None)
    return with_path_columns(images.join(changed, without_scheme("path") == changed["inner_path"], "left_semi"))


def refresh_dataset(
    files: DataFrame,
    read: Callable[[DataFrame], DataFrame],
    target: str,
    previous: str | None = None,
    size: int = 150,
    on_unseen: str = "error",
    resample: str = "nearest",
    alpha: str = "black",
) -> DataFrame:
    """Bring prepared tables up to date with a new listing, preparing only what changed.

    ``files`` is the current listing with contents, and ``read`` gives the decoded images
    of a table of its paths (see ``read_changed_images``). ``previous`` is the target of an
    earlier refresh with the same settings; without it everything is new. Files are compared
    by a checksum of their bytes, since copied files carry old times.

    Features of unchanged images are copied. Deleted images are left out. The label index
    is fitted anew, so an unchanged image can get another label. The result is written to
    ``target``, a new folder, so that readers of ``previous`` are not disturbed and an
    interrupted refresh can be repeated. Returns the rows with ``change``: 'added',
    'replaced' or 'kept'.
    """
    spark = files.sparkSession
    treatment = {"size": int(size), "resample": resample, "alpha": alpha}
    if previous is not None:
        before = spark.read.parquet(f"{previous}/settings").first().asDict()
        if before != treatment:
            raise ValueError(f"{previous} was prepared with {before}")
        known = spark.read.parquet(f"{previous}/files").select("image_id", F.col("digest").alias("old"), F.col("valid").alias("was_valid"))
    else:
        known = spark.createDataFrame([], "image_id string, old string, was_valid boolean")
    listing = files.where(F.col("split").isin(*I.LABELLED_SPLITS)).select(
        "path", "image_id", "split", "label_txt", F.sha2("content", 256).alias("digest")
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("old") != F.col("digest"), "replaced").otherwise("kept")
    path = new_scratch(spark, "listing")
    listing.join(known, "image_id", "left").withColumn("change", change).drop("old").write.parquet(path)
    listing = spark.read.parquet(path)

    changed = listing.where("change != 'kept'")
    images = read(changed.select("path"))
    fresh_path = new_scratch(spark, "fresh-features")
    fresh = transform_images(images, "features", keep=["image_id"], size=size, resample=resample, alpha=alpha, keep_invalid=True)
    with decoding_images(spark):
        fresh.write.option("parquet.block.row.count.limit", ROWS_PER_GROUP).parquet(fresh_path)
    fresh = spark.read.parquet(fresh_path)

    decoded = fresh.select("image_id", F.col("features").isNotNull().alias("decoded"))
    valid = F.when(F.col("change") == "kept", F.col("was_valid")).otherwise(F.coalesce("decoded", F.lit(False)))
    listed = listing.join(decoded, "image_id", "left").select("image_id", "split", "label_txt", "digest", "change", valid.alias("valid"))
    listed.write.mode("overwrite").parquet(f"{target}/files")
    listed = spark.read.parquet(f"{target}/files")
    index = label_index(listed)
    check_labels(listed, index, on_unseen)
    index.coalesce(1).write.mode("overwrite").parquet(f"{target}/labels")

    columns = ["image_id", "split", "label_txt", "features", "change"]
    new = fresh.where("features IS NOT NULL").join(broadcast_if_small(listed.drop("valid", "digest")), "image_id")
    rows = new.select(columns)
    if previous is not None:
        # Most images stay, so those that do not are the shorter list.
        kept_ids = listed.where("change = 'kept'").select("image_id")
        gone = known.select("image_id").join(kept_ids, "image_id", "left_anti")
        old = read_features(spark, f"{previous}/features", ["image_id", "split", "label_txt", "features"])
        rows = rows.unionByName(old.join(broadcast_if_small(gone), "image_id", "left_anti").withColumn("change", F.lit("kept")))
    lookup = broadcast_if_small(index.select("label_txt", F.col("label").cast("double").alias("label")))
    rows = rows.join(lookup, "label_txt", "left").select(*FEATURE_COLUMNS, "change")
    writer = rows.write.mode("overwrite").option("parquet.block.row.count.limit", ROWS_PER_GROUP)
    writer.partitionBy("split").parquet(f"{target}/features")
    # Written last: a target without it is unfinished.
    settings = spark.createDataFrame([tuple(treatment.values())], "size int, resample string, alpha string")
    settings.coalesce(1).write.mode("overwrite").parquet(f"{target}/settings")
    return read_features(spark, f"{target}/features", [*FEATURE_COLUMNS, "change"])


def read_prepared(spark: SparkSession, target: str, report: dict | None = None) -> DataFrame:
    return read_features(spark, (report or {}).get("features", f"{target}/features"))
