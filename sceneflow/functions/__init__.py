"""Scalar column helpers (paths, pixels, score vectors, log fields)."""

from sceneflow.functions.columns import (
    DEFAULT_MODEL,
    argmax,
    byte_checksum,
    class_name,
    class_probabilities,
    confidence,
    extension,
    file_name,
    format_confidence,
    format_timestamp,
    is_hidden_name,
    label_from_path,
    model_tag,
    normalize_path,
    parse_model_tag,
    pixel_checksum,
    resolved_model_name,
    scale_pixels,
    softmax,
    split_of_path,
    utc_timestamp,
)

__all__ = [
    "DEFAULT_MODEL",
    "argmax",
    "byte_checksum",
    "class_name",
    "class_probabilities",
    "confidence",
    "extension",
    "file_name",
    "format_confidence",
    "format_timestamp",
    "is_hidden_name",
    "label_from_path",
    "model_tag",
    "normalize_path",
    "parse_model_tag",
    "pixel_checksum",
    "resolved_model_name",
    "scale_pixels",
    "softmax",
    "split_of_path",
    "utc_timestamp",
]
