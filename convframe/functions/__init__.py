"""Column expressions: validation, tensor layout, prediction decoding, UTC time buckets."""

from convframe.functions.columns import (
    IMAGE_CHANNELS,
    IMAGE_HEIGHT,
    IMAGE_SIZE,
    IMAGE_WIDTH,
    NUM_CLASSES,
    argmax_first,
    data_ok,
    flatten_hwc,
    label_ok,
    logsumexp,
    norm_text,
    pixels_ok,
    relu,
    reshape_hwc,
    shape_ok,
    softmax,
    split_ok,
    top_confidence,
    top_margin,
    unwrap_label,
    utc_date,
    utc_hour,
    utc_month,
    utc_week_monday,
    vector_ok,
)

__all__ = [
    "IMAGE_CHANNELS",
    "IMAGE_HEIGHT",
    "IMAGE_SIZE",
    "IMAGE_WIDTH",
    "NUM_CLASSES",
    "argmax_first",
    "data_ok",
    "flatten_hwc",
    "label_ok",
    "logsumexp",
    "norm_text",
    "pixels_ok",
    "relu",
    "reshape_hwc",
    "shape_ok",
    "softmax",
    "split_ok",
    "top_confidence",
    "top_margin",
    "unwrap_label",
    "utc_date",
    "utc_hour",
    "utc_month",
    "utc_week_monday",
    "vector_ok",
]
