"""Tensor-layout column functions: channel axis, float cast, flatten, reshape, argmax, correctness.

Images are stored flat (row-major, channels last); these functions move
between that layout and nested arrays, and decode class vectors, all with
built-in Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from convframe.functions.columns import argmax_first, col_of, flatten_hwc, reshape_hwc


def add_channel_axis(col: str | Column, kind: str = "image") -> Column:
    """Append a length-1 axis: (h, w) nested images become (h, w, 1); a scalar label becomes [label].

    On flat storage an image already has its channel axis implied, so only
    nested images and labels change.
    """
    c = col_of(col)
    if kind == "label":
        return F.array(c)
    return F.transform(c, lambda row: F.transform(row, lambda v: F.array(v)))


def cast_float32(col: str | Column, array: bool = True) -> Column:
    """Cast values to 32-bit floats without rescaling."""
    return col_of(col).cast("array<float>" if array else "float")


def flatten_tensor(col: str | Column) -> Column:
    """Flatten an (h, w, c) nested array in row-major order: index (r * w + c) * C + ch."""
    return flatten_hwc(col)


def reshape_tensor(col: str | Column, shape: tuple[int, int, int] = (28, 28, 1)) -> Column:
    """Restore a flat vector to an (h, w, c) nested array; a wrong length raises an error."""
    h, w, c = shape
    return reshape_hwc(col, h, w, c)


def argmax_class(col: str | Column, num_classes: int = 10) -> Column:
    """Zero-based index of the first maximum; null for null, wrong-length or NaN-holding vectors."""
    return argmax_first(col, num_classes)


def is_correct(predicted: str | Column, label: str | Column) -> Column:
    """True only when the predicted class equals the label (a null class is wrong)."""
    return F.coalesce(col_of(predicted) == col_of(label), F.lit(False))
