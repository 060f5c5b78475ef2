"""Column-to-column helpers.

Every function here takes and returns a ``Column`` built from Spark's own
expressions, so it stays inside whole-stage code generation and never crosses
into Python at run time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_MODEL = "model_cnn.h5"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- paths


def normalize_path(path: Column | str) -> Column:
    """Backslashes become '/'; nothing else changes."""
    return F.regexp_replace(_col(path), r"\\", "/")


def path_segments(path_norm: Column | str) -> Column:
    return F.split(_col(path_norm), "/")


def label_from_path(path_norm: Column | str) -> Column:
    """The immediate parent folder name, exactly as written (null for a bare name)."""
    segs = path_segments(path_norm)
    return F.when(F.size(segs) >= 2, F.try_element_at(segs, F.lit(-2)))


def file_name(path: Column | str) -> Column:
    """Text after the last '/' or '\\'."""
    return F.regexp_extract(_col(path), r"([^/\\]*)$", 1)


def split_of_path(path_norm: Column | str) -> Column:
    """The folder segment 'train', 'test' or 'uploads' that the path contains."""
    segs = path_segments(path_norm)
    dirs = F.slice(segs, 1, F.greatest(F.size(segs) - 1, F.lit(0)))
    return (
        F.when(F.array_contains(dirs, "train"), F.lit("train"))
        .when(F.array_contains(dirs, "test"), F.lit("test"))
        .when(F.array_contains(dirs, "uploads"), F.lit("uploads"))
    )


def extension(path: Column | str) -> Column:
    """Lower-cased text after the last '.' of the file name ('' when none)."""
    return F.lower(F.regexp_extract(file_name(path), r"\.([^.]*)$", 1))


def is_hidden_name(path: Column | str) -> Column:
    """Hadoop's listing rule: names starting with '_' or '.' are not data files."""
    return file_name(path).rlike(r"^[_.]")


# ---------------------------------------------------------------- pixels


def scale_pixels(values: Column | str) -> Column:
    """Bytes 0..255 to doubles in [0, 1]."""
    return F.transform(_col(values), lambda v: v.cast("double") / F.lit(255.0))


def pixel_checksum(features: Column | str) -> Column:
    """sum over i of (i + 1) * round(255 * features[i]), as bigint."""
    return F.aggregate(
        F.transform(
            _col(features),
            lambda v, i: (i.cast("long") + 1) * F.round(v * 255.0).cast("long"),
        ),
        F.lit(0).cast("long"),
        lambda acc, x: acc + x,
    )


def byte_checksum(values: Column | str) -> Column:
    """sum over i of (i + 1) * values[i] for an array of small integers."""
    return F.aggregate(
        F.transform(_col(values), lambda v, i: (i.cast("long") + 1) * v.cast("long")),
        F.lit(0).cast("long"),
        lambda acc, x: acc + x,
    )


# ---------------------------------------------------------------- score vectors


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Without this, an array expression used inside a lambda is re-evaluated
    for every element, which makes softmax quadratic in the vector length.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def softmax(scores: Column | str) -> Column:
    """exp(x - max x) / sum exp(x - max x) over an array, in double."""
    x = _col(scores)
    return _bind(
        F.array_max(x).cast("double"),
        lambda m: _bind(
            F.transform(x, lambda v: F.exp(v.cast("double") - m)),
            lambda e: _bind(
                F.aggregate(e, F.lit(0.0).cast("double"), lambda acc, v: acc + v),
                lambda total: F.transform(e, lambda v: v / total),
            ),
        ),
    )


def argmax(values: Column | str) -> Column:
    """0-based index of the first maximum; null for an empty array."""
    x = _col(values)
    return F.when(
        F.size(x) > 0, (F.array_position(x, F.array_max(x)) - 1).cast("int")
    )


def confidence(probabilities: Column | str) -> Column:
    """The largest value of the vector; null for an empty one."""
    return F.array_max(_col(probabilities)).cast("double")


def class_name(index: Column | str, names: Column | str) -> Column:
    """names[index] (0-based) when in range, else the index's decimal digits."""
    i = _col(index)
    n = _col(names)
    return F.when(
        (i >= 0) & (i < F.size(n)), F.get(n, i)
    ).otherwise(i.cast("string"))


def class_probabilities(probabilities: Column | str, names: Column | str) -> Column:
    """Map from class name to probability."""
    p = _col(probabilities)
    n = _col(names)
    keys = F.transform(p, lambda _v, k: class_name(k, n))
    return F.map_from_arrays(keys, p)


def format_confidence(c: Column | str) -> Column:
    """Percent with two decimals, halves rounded up: 0.5 gives '50.00%'."""
    return F.format_string("%.2f%%", _col(c) * F.lit(100.0))


# ---------------------------------------------------------------- log fields


def model_tag(name: Column | str) -> Column:
    """The JSON tag stored with each logged prediction: {"model": name}."""
    return F.to_json(F.struct(_col(name).alias("model")))


def parse_model_tag(tag: Column | str) -> Column:
    """The string value of key 'model' of a JSON object, else null."""
    v = F.try_parse_json(_col(tag))
    m = F.variant_get(v, "$.model", "variant")
    return F.when(
        F.schema_of_variant(m) == F.lit("STRING"),
        F.variant_get(v, "$.model", "string"),
    )


def utc_timestamp(at: _dt.datetime | None = None) -> Column:
    """Current (or the given) instant as UTC wall-clock time without zone.

    A naive ``at`` is taken to be UTC already.
    """
    if at is None:
        return F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.localtimestamp())
    if at.tzinfo is not None:
        at = at.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def format_timestamp(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' plus '.ffffff' unless the fraction is zero."""
    t = _col(ts)
    base = F.date_format(t, "yyyy-MM-dd HH:mm:ss")
    frac = F.date_format(t, "SSSSSS")
    return F.when(frac == F.lit("000000"), base).otherwise(F.concat(base, F.lit("."), frac))


def resolved_model_name(name: Column | str, default: str = DEFAULT_MODEL) -> Column:
    """A request without a model name uses the default model."""
    return F.coalesce(_col(name), F.lit(default))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the service tables (registered as views by their
# names) that state what the column helpers compute; the tests compare them.

# The model name of a JSON tag: the string value of key 'model' of an object.
MODEL_NAME_OF_TAG_SQL = """CASE
    WHEN NOT json_valid(features) THEN NULL
    WHEN json_type(features) <> 'OBJECT' THEN NULL
    WHEN json_type(features, '$.model') = 'VARCHAR' THEN json_extract_string(features, '$.model')
END"""

PARSE_MODEL_TAG_SQL = f"""
SELECT features, {MODEL_NAME_OF_TAG_SQL} AS model_name
FROM (SELECT DISTINCT features FROM predictions)
"""

FORMAT_TIMESTAMP_SQL = """
SELECT created_at,
       CASE WHEN microsecond(created_at) % 1000000 = 0
            THEN strftime(created_at, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(created_at, '%Y-%m-%d %H:%M:%S.%f') END AS text
FROM (SELECT DISTINCT created_at FROM predictions WHERE created_at IS NOT NULL)
"""

ARGMAX_SQL = """
SELECT request_id, received_at,
       CASE WHEN len(features) = 0 THEN NULL
            ELSE CAST(list_position(features, list_max(features)) - 1 AS INTEGER) END AS idx
FROM feature_requests WHERE features IS NOT NULL
"""

CONFIDENCE_SQL = """
SELECT request_id, received_at, list_max(features) AS conf
FROM feature_requests WHERE features IS NOT NULL
"""
