"""Image tables: listing, decoding statistics, profiles and feature extraction.

Inputs are the two views of one image folder (see ``sceneflow.sources.files``):

* ``files``: the raw listing with path columns (``list_files``), one row per
  listed file with its bytes;
* ``images``: the decoded view with path columns (``decoded_view``), one row
  per listed file with ``valid`` and the raster.

Counting work is plain aggregation with map-side partial aggregates; only the
pixel stages go to Python, once per image.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sceneflow.functions import extension
from sceneflow.operators.pixels import transform_images
from sceneflow.session import new_scratch
from sceneflow.sources.files import decoding_images, png_color_type, with_path_columns

LABELLED_SPLITS = ("train", "test")


def decoded_view(images: DataFrame) -> DataFrame:
    """Add path_norm, image_id, split and label_txt to decoded rows."""
    return with_path_columns(images)


def scan_listing(files: DataFrame) -> DataFrame:
    """The raw file table as listed: path, modificationTime, length, content, split."""
    return files.select("path", "modificationTime", "length", "content", "split")


def normalized_paths(files: DataFrame) -> DataFrame:
    return files.select("path", "path_norm")


def path_labels(files: DataFrame) -> DataFrame:
    """Label of every listed train and test file, from its parent folder."""
    return files.where(F.col("split").isin(*LABELLED_SPLITS)).select("image_id", "label_txt")


def filter_image_types(files: DataFrame, exts: tuple[str, ...] = ("jpg", "jpeg", "png")) -> DataFrame:
    """Files whose name ends in '.' plus an accepted extension, any case.

    The content is not inspected."""
    wanted = [e.lower() for e in exts]
    ext = extension("path")
    has_dot = F.regexp_extract("path", r"([^/\\]*)$", 1).contains(".")
    return files.where(has_dot & ext.isin(*wanted)).select("path", ext.alias("extension"))


def decodable(images: DataFrame) -> DataFrame:
    """The decodable rows, for later stages."""
    return images.where("valid")


def drop_undecodable_counts(images: DataFrame) -> DataFrame:
    """Per split: listed, decodable and dropped files, in one pass."""
    return (
        images.groupBy("split")
        .agg(
            F.count("*").alias("n_listed"),
            F.count_if(F.col("valid")).alias("n_decodable"),
        )
        .withColumn("n_dropped", F.col("n_listed") - F.col("n_decodable"))
    )


def preprocess_stats(images: DataFrame, split: str = "train") -> DataFrame:
    """Per label: listed files and decodable ones, before and after decoding."""
    return (
        images.where(F.col("split") == split)
        .groupBy("label_txt")
        .agg(F.count("*").alias("n_raw"), F.count_if(F.col("valid")).alias("n_kept"))
        .orderBy(F.desc("n_raw"), F.asc("label_txt"))
    )


def class_counts(images: DataFrame, split: str = "train") -> DataFrame:
    """Kept images per label in one split, largest first, ties by label."""
    return (
        images.where((F.col("split") == split) & F.col("valid"))
        .groupBy("label_txt")
        .agg(F.count("*").alias("nb_images"))
        .orderBy(F.desc("nb_images"), F.asc("label_txt"))
    )


def total_count(images: DataFrame) -> DataFrame:
    """Kept images per split, for every split with a listed file."""
    return images.groupBy("split").agg(F.count_if(F.col("valid")).alias("n"))


def leaked_test_images(images: DataFrame) -> DataFrame:
    """Test images whose pixels are also those of a training image.

    A model has seen them, so they make its test accuracy look better than it is.
    File names and formats do not matter, only size, channels and pixel bytes. For each
    such image: the number of equal training images, the smallest id among them, and
    whether all of them have its label. Images are decoded once, and only digests of
    their pixels are written to the shared folder and compared.
    """
    spark = images.sparkSession
    picture = ["height", "width", "n_channels", "pixels"]
    path = new_scratch(spark, "pixel-digests")
    kept = images.where(F.col("valid") & F.col("split").isin(*LABELLED_SPLITS))
    with decoding_images(spark):
        kept.select("image_id", "split", "label_txt", *picture[:3], F.sha2("data", 256).alias("pixels")).write.parquet(path)
    digests = spark.read.parquet(path)
    seen = digests.where("split = 'train'").groupBy(*picture).agg(
        F.count("*").alias("n_train"),
        F.min("image_id").alias("train_id"),
        F.min("label_txt").alias("first_label"),
        F.max("label_txt").alias("last_label"),
    )
    same_label = (F.col("first_label") == F.col("label_txt")) & (F.col("last_label") == F.col("label_txt"))
    return digests.where("split = 'test'").join(seen, picture).select(
        "image_id", "label_txt", "n_train", "train_id", same_label.alias("same_label")
    )


def image_profile(files: DataFrame, images: DataFrame) -> DataFrame:
    """Per (split, label): count, size range and source channel layouts.

    Gray with alpha cannot be told from gray after decoding, so the layout
    also reads the PNG header's colour type from the raw bytes.
    """
    header = files.select("path", png_color_type(F.col("content")).alias("color_type"))
    kept = images.where(F.col("valid") & F.col("split").isin(*LABELLED_SPLITS))
    rows = kept.join(header, "path", "left")
    gray_alpha = F.col("color_type") == 4
    layout = (
        F.when(gray_alpha, "gray_alpha")
        .when(F.col("n_channels") == 1, "gray")
        .when(F.col("n_channels") == 3, "rgb")
        .when(F.col("n_channels") == 4, "rgba")
    )
    rows = rows.withColumn("layout", layout)
    return rows.groupBy("split", "label_txt").agg(
        F.count("*").alias("n"),
        F.min("height").alias("min_height"),
        F.max("height").alias("max_height"),
        F.min("width").alias("min_width"),
        F.max("width").alias("max_width"),
        F.count_if(F.col("layout") == "rgb").alias("n_rgb"),
        F.count_if(F.col("layout") == "rgba").alias("n_rgba"),
        F.count_if(F.col("layout") == "gray").alias("n_gray"),
        F.count_if(F.col("layout") == "gray_alpha").alias("n_gray_alpha"),
    )


def decode_summary(images: DataFrame) -> DataFrame:
    """Per listed file: valid flag, raster size, stored channels and checksum."""
    ok = transform_images(
        images.where("valid"), "decoded", keep=["image_id", "valid", "height", "width", "n_channels"]
    )
    bad = images.where("NOT valid").select(
        "image_id",
        "valid",
        F.lit(None).cast("int").alias("height"),
        F.lit(None).cast("int").alias("width"),
        F.lit(None).cast("int").alias("n_channels"),
        F.lit(None).cast("long").alias("checksum"),
    )
    return ok.unionByName(bad)


def rgb_summary(images: DataFrame, alpha: str = "black") -> DataFrame:
    return transform_images(decodable(images), "rgb", keep=["image_id", "height", "width"], alpha=alpha)


def resized_summary(images: DataFrame, size: int = 150, resample: str = "nearest", alpha: str = "black") -> DataFrame:
    return transform_images(
        decodable(images), "resized", keep=["image_id"], size=size, resample=resample, alpha=alpha
    )


def resized_pixels(images: DataFrame, size: int = 150, resample: str = "nearest", alpha: str = "black") -> DataFrame:
    return transform_images(
        decodable(images), "pixels", keep=["image_id"], size=size, resample=resample, alpha=alpha
    )


def flatten_pixels(images: DataFrame, size: int = 150, alpha: str = "black") -> DataFrame:
    px = resized_pixels(images, size=size, resample="nearest", alpha=alpha)
    return px.select("image_id", F.col("pixels").alias("values"))


def featurize(
    images: DataFrame,
    size: int = 150,
    resample: str = "nearest",
    alpha: str = "black",
    splits: tuple[str, ...] = LABELLED_SPLITS,
    keep: tuple[str, ...] = ("image_id", "label_txt"),
) -> DataFrame:
    """Label and model input vector of each decodable file, in one pass."""
    rows = decodable(images).where(F.col("split").isin(*splits))
    return transform_images(rows, "features", keep=list(keep), size=size, resample=resample, alpha=alpha)


def class_pixel_checksums(images: DataFrame, label_index: DataFrame, size: int = 16) -> DataFrame:
    """Per class of train: kept images and a position-weighted pixel checksum."""
    train = decodable(images).where(F.col("split") == "train")
    sums = transform_images(train, "resized", keep=["label_txt"], size=size).groupBy("label_txt").agg(
        F.count("*").alias("nb_images"), F.sum("pixel_checksum").cast("long").alias("pixel_checksum")
    )
    return sums.join(label_index.select("label", "label_txt"), "label_txt", "left").select(
        "label", "label_txt", "nb_images", "pixel_checksum"
    )
