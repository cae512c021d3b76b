"""How a saved model copes with digits that don't sit where it learned them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from convframe.operators import network as net
from convframe.operators.reduction import tree_sum
from convframe.operators.scoring import broadcast_model, spread_rows
from convframe.operators.vectors import to_matrix
from convframe.sources.images import valid_current_images
from convframe.sources.models import load_model


def shifted(images: np.ndarray, dy: int, dx: int) -> np.ndarray:
    """Images (rows, height, width, ...) moved down by ``dy`` and right by ``dx``, with zeros where nothing moves in."""
    out = np.zeros_like(images)
    height, width = images.shape[1:3]
    if abs(dy) < height and abs(dx) < width:
        out[:, max(dy, 0) : height + min(dy, 0), max(dx, 0) : width + min(dx, 0)] = images[
            :, max(-dy, 0) : height + min(-dy, 0), max(-dx, 0) : width + min(-dx, 0)]
    return out


def shift_robustness(spark: SparkSession, data_dir: str, model_id: int = 2, max_shift: int = 2,
                     model_dir: str | None = None) -> DataFrame:
    """Accuracy on the current test images when all are moved by ``dy`` rows and ``dx`` columns, for each shift.

    The moved copies exist only inside a task, a block of images at a time; a
    task returns its counts, so no more rows travel than for a single scoring.
    """
    model = load_model(spark, data_dir, model_id, model_dir)
    shifts = [(dy, dx) for dy in range(-max_shift, max_shift + 1) for dx in range(-max_shift, max_shift + 1)]
    shared = broadcast_model(spark, model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        spec = shared.value["spec"]
        params = {name: value.astype(np.float64) for name, value in shared.value["params"].items()}
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                labels = batch.column(0).slice(start, 256).to_numpy()
                images = to_matrix(batch.column(1).slice(start, 256), spec.input_size).reshape(
                    -1, spec.height, spec.width, spec.channels)
                classes = [net.forward(params, shifted(images, *s).reshape(len(images), -1), spec).argmax(1) for s in shifts]
                yield np.array([len(labels)]), np.array([(c == labels).sum() for c in classes])

    tests = valid_current_images(spark, data_dir, ["label", "pixels"], split="test").select("label", "pixels")
    n, correct = tree_sum(spread_rows(tests), count, [(1,), (len(shifts),)], np.int64)
    n_images = int(n[0])
    return spark.createDataFrame(
        [(dy, dx, n_images, int(c), 100.0 * int(c) / n_images if n_images else None) for (dy, dx), c in zip(shifts, correct, strict=True)],
        "dy int, dx int, n_images long, n_correct long, accuracy_pct double")
