"""Column expressions shared by the jobs.

All of these are built-in Spark SQL expressions, so they stay JVM-side and
inside whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IMAGE_HEIGHT = 28
IMAGE_WIDTH = 28
IMAGE_CHANNELS = 1
IMAGE_SIZE = IMAGE_HEIGHT * IMAGE_WIDTH * IMAGE_CHANNELS
NUM_CLASSES = 10

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_text(c: str | Column) -> Column:
    """Trim all leading and trailing white space (spaces, tabs, newlines) and lower-case."""
    return F.lower(F.regexp_replace(col_of(c), r"^\s+|\s+$", ""))


def split_ok(split_norm: str | Column) -> Column:
    s = col_of(split_norm)
    return s.isNotNull() & s.isin("train", "test")


def label_ok(label: str | Column) -> Column:
    lab = col_of(label)
    return lab.isNotNull() & (lab >= 0) & (lab <= NUM_CLASSES - 1)


def has_null_element(arr: str | Column) -> Column:
    """True when a non-null array holds a null element (built-in functions, no per-element lambda)."""
    a = col_of(arr)
    return F.size(F.array_compact(a)) != F.size(a)


def has_nan_element(arr: str | Column) -> Column:
    """True when a float array holds a NaN (Spark orders NaN above every number)."""
    return F.isnan(F.array_max(col_of(arr)))


def out_of_range(arr: str | Column, lo: float = 0, hi: float = 255) -> Column:
    a = col_of(arr)
    return (F.array_min(a) < lo) | (F.array_max(a) > hi)


def pixels_ok(pixels: str | Column = "pixels", size: int = IMAGE_SIZE) -> Column:
    """True when the array holds exactly ``size`` non-null values in 0-255."""
    p = col_of(pixels)
    return F.coalesce(
        p.isNotNull() & (F.size(p) == size) & ~has_null_element(p) & ~out_of_range(p),
        F.lit(False),
    )


def shape_ok(h: str = "height", w: str = "width", c: str = "channels", size: int = IMAGE_SIZE) -> Column:
    return F.coalesce(F.col(h) * F.col(w) * F.col(c) == size, F.lit(False))


def data_ok(data: str | Column = "data", size: int = IMAGE_SIZE) -> Column:
    """Staged float feature vector usable for scoring: ``size`` values, none null or NaN, all 0-255."""
    d = col_of(data)
    return F.coalesce(
        d.isNotNull() & (F.size(d) == size) & ~has_null_element(d) & ~has_nan_element(d) & ~out_of_range(d),
        F.lit(False),
    )


def unwrap_label(y_true: str | Column = "y_true", num_classes: int = NUM_CLASSES) -> Column:
    """The single element of a one-element label array as an int, when it is a whole class index."""
    y = col_of(y_true)
    v = F.get(y, 0)
    ok = (
        y.isNotNull()
        & (F.size(y) == 1)
        & v.isNotNull()
        & ~F.isnan(v)
        & (v == F.floor(v))
        & (v >= 0)
        & (v <= num_classes - 1)
    )
    return F.when(F.coalesce(ok, F.lit(False)), v.cast("int"))


def vector_ok(p: str | Column = "prediction", n: int = NUM_CLASSES) -> Column:
    """A probability vector is usable when it has ``n`` elements, none null or NaN."""
    v = col_of(p)
    return F.coalesce(
        v.isNotNull() & (F.size(v) == n) & ~has_null_element(v) & ~has_nan_element(v),
        F.lit(False),
    )


def argmax_first(p: str | Column = "prediction", n: int = NUM_CLASSES) -> Column:
    """Zero-based index of the first maximum; null for an unusable vector."""
    v = col_of(p)
    return F.when(vector_ok(v, n), (F.array_position(v, F.array_max(v)) - 1).cast("int"))


def top_confidence(p: str | Column = "prediction", n: int = NUM_CLASSES) -> Column:
    v = col_of(p)
    return F.when(vector_ok(v, n), F.array_max(v))


def top_margin(p: str | Column = "prediction", n: int = NUM_CLASSES) -> Column:
    """Largest value minus the second largest (0 when the top two tie)."""
    v = col_of(p)
    srt = F.sort_array(v, asc=False)
    return F.when(vector_ok(v, n), F.get(srt, 0) - F.get(srt, 1))


def prob_of(p: str | Column, idx: str | Column) -> Column:
    return F.get(col_of(p), col_of(idx))


def softmax(logits: str | Column) -> Column:
    """Numerically stable softmax of an array column (max subtracted first)."""
    z = col_of(logits).cast("array<double>")
    mx = F.array_max(z)
    e = F.transform(z, lambda v: F.exp(v - mx))
    total = F.aggregate(e, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(e, lambda v: v / total)


def relu(x: str | Column) -> Column:
    """Element-wise max(v, 0), keeping the element type."""
    return F.transform(col_of(x), lambda v: F.when(v < 0, v * 0).otherwise(v))


def logsumexp(logits: str | Column) -> Column:
    z = col_of(logits).cast("array<double>")
    mx = F.array_max(z)
    return mx + F.log(F.aggregate(z, F.lit(0.0), lambda acc, v: acc + F.exp(v - mx)))


def reshape_hwc(flat: str | Column, h: int = IMAGE_HEIGHT, w: int = IMAGE_WIDTH, c: int = IMAGE_CHANNELS) -> Column:
    """Nested (h, w, c) array from a flat row-major vector; a wrong length raises."""
    v = col_of(flat)
    checked = F.when(
        F.size(v) == h * w * c, v
    ).otherwise(F.raise_error(F.concat(F.lit(f"reshape: expected {h * w * c} values, got "), F.size(v).cast("string"))))
    rows = F.sequence(F.lit(0), F.lit(h - 1))
    cols = F.sequence(F.lit(0), F.lit(w - 1))
    # The vector is checked and cut once for each row of the image, not for each pixel.
    if c == 1:
        return F.transform(rows, lambda r: F.transform(F.slice(checked, r * w + 1, w), lambda value: F.array(value)))
    return F.transform(rows, lambda r: F.transform(cols, lambda cc: F.slice(checked, r * (w * c) + cc * c + 1, c)))


def flatten_hwc(nested: str | Column) -> Column:
    """Row-major flattening of an (h, w, c) nested array."""
    return F.flatten(F.flatten(col_of(nested)))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Instant truncated to the start of its UTC hour."""
    m = F.unix_micros(col_of(ts))
    return F.timestamp_micros(F.floor(m / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def utc_week_monday(ts: str | Column) -> Column:
    """Monday starting the ISO week of an instant, in UTC (1970-01-01 was a Thursday)."""
    d = F.floor(F.unix_micros(col_of(ts)) / _MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(d - F.pmod(d + 3, F.lit(7)))


def utc_month(ts: str | Column) -> Column:
    return F.trunc(utc_date(ts), "month")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(1e6)
