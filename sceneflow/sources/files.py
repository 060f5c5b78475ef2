"""Image folders as tables.

``scan_files`` is the raw listing (one row per file at any depth, with its
bytes); ``read_images`` decodes the same files with Spark's JVM image source.
Both sources skip empty files and names starting with '_' or '.', so the two
tables describe the same set of files.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sceneflow.functions import label_from_path, normalize_path, split_of_path
from sceneflow.session import setting

# The fixed raw file schema of the binary file source.
RAW_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Spark's image schema (pyspark.ml.image.ImageSchema.imageSchema), spelled out
# so streaming reads can pass it explicitly.
IMAGE_SCHEMA = T.StructType(
    [
        T.StructField(
            "image",
            T.StructType(
                [
                    T.StructField("origin", T.StringType(), True),
                    T.StructField("height", T.IntegerType(), False),
                    T.StructField("width", T.IntegerType(), False),
                    T.StructField("nChannels", T.IntegerType(), False),
                    T.StructField("mode", T.IntegerType(), False),
                    T.StructField("data", T.BinaryType(), False),
                ]
            ),
            True,
        )
    ]
)


# Settings under which many image files are decoded (see ``decoding_images``).
DECODING_SETTINGS = {
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.files.openCostInBytes": 256 << 10,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 32,
}


@contextmanager
def decoding_images(spark: SparkSession) -> Iterator[None]:
    """Decode image files faster in the jobs that run meanwhile; their rows are the same.

    The image source makes a row converter for every file. Generating code for it takes
    longer than decoding a small image, so converters are interpreted. A task takes some
    hundred small files instead of about thirty, and passes a few rasters at a time to Python.
    """
    with ExitStack() as settings:
        for key, value in DECODING_SETTINGS.items():
            settings.enter_context(setting(spark, key, value))
        yield


def scan_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under ``root`` at any depth, no extension filter.

    Columns: path, modificationTime (timestamp without zone), length, content.
    Selecting only path and length later prunes the content read.
    """
    reader = (
        spark.read.format("binaryFile")
        .schema(RAW_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(root)
    return df.select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modificationTime"),
        "length",
        "content",
    )


def origin_to_path(origin: F.Column) -> F.Column:
    """The image source percent-encodes its origin URI; give back the file path
    in the binary file source's spelling ('file:/x', spaces unescaped)."""
    decoded = F.url_decode(F.replace(origin, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"^file:///", "file:/")


def without_scheme(path: F.Column | str) -> F.Column:
    """The path inside its file system: 'file:/x', 'file:///x' and '/x' are the same file."""
    return F.regexp_replace(path, r"^[A-Za-z][\w+.-]+:(//[^/]*)?", "")


def images_from_source(df: DataFrame) -> DataFrame:
    """Flatten image-source rows to (path, valid, height, width, n_channels, data).

    Undecodable files have height -1 in the source; they keep their row with
    ``valid`` false and null raster fields.
    """
    im = F.col("image")
    valid = im["height"] > 0
    return df.select(
        origin_to_path(im["origin"]).alias("path"),
        valid.alias("valid"),
        F.when(valid, im["height"]).alias("height"),
        F.when(valid, im["width"]).alias("width"),
        F.when(valid, im["nChannels"]).alias("n_channels"),
        F.when(valid, im["data"]).alias("data"),
    )


def read_images(spark: SparkSession, root: str, only: list[int] | None = None) -> DataFrame:
    """Decode every file under ``root`` with the JVM image source (PNG, JPEG).

    Rasters come as BGR(A) or single-channel bytes, row-major; gray with alpha
    loses its alpha. Invalid files keep a row with ``valid`` false. With ``only``, files
    whose path (``without_scheme``) has none of these ``xxhash64`` values are listed but not opened.
    """
    df = (
        spark.read.format("image")
        .schema(IMAGE_SCHEMA)
        .option("dropInvalid", "false")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    if only is not None:
        # Written as text, since a Column for each value takes a call to the JVM.
        chosen = F.expr(f"file_hash IN ({', '.join(f'{h}L' for h in only)})")
        df = df.withColumn("file_hash", F.xxhash64(without_scheme(origin_to_path(F.col("_metadata.file_path"))))).where(chosen)
    return images_from_source(df)


def list_files(raw: DataFrame, repeated: bool = True) -> DataFrame:
    """Apply the listing rules to a raw file table and add derived columns.

    A file is listed unless its name starts with '_' or '.', or it is empty;
    repeated paths are one file. Adds path_norm, image_id (the normalized
    path), split and label_txt.

    A scan of folders (``scan_files``) lists each path once already; pass it with
    ``repeated=False``, which saves shuffling the contents.
    """
    name = F.regexp_extract("path", r"([^/\\]*)$", 1)
    listed = raw.where((F.col("length") > 0) & ~name.rlike(r"^[_.]"))
    return with_path_columns(listed.dropDuplicates(["path"]) if repeated else listed)


def with_path_columns(df: DataFrame) -> DataFrame:
    norm = normalize_path("path")
    return (
        df.withColumn("path_norm", norm)
        .withColumn("image_id", F.col("path_norm"))
        .withColumn("split", split_of_path("path_norm"))
        .withColumn("label_txt", label_from_path("path_norm"))
    )


def is_png_or_jpeg(content: F.Column) -> F.Column:
    """Whether a file starts with the eight-byte PNG signature or the JPEG bytes FF D8."""
    starts = [(8, "89504E470D0A1A0A"), (2, "FFD8")]
    png, jpeg = (F.hex(F.substring(content, 1, n)) == signature for n, signature in starts)
    return png | jpeg


def png_color_type(content: F.Column) -> F.Column:
    """Colour type byte of a PNG header (0 gray, 2 RGB, 3 palette, 4 gray+alpha,
    6 RGBA); null for anything that is not a PNG."""
    is_png = F.substring(content, 1, 8) == F.unhex(F.lit("89504E470D0A1A0A"))
    return F.when(is_png, F.conv(F.hex(F.substring(content, 26, 1)), 16, 10).cast("int"))
