"""Single-process computations the tests compare against, read straight from the Parquet files."""

from __future__ import annotations

import numpy as np

from convframe.operators import network as N
from oracle import duck

SHAPES = N.DEFAULT_SPEC.shapes()


def model_params(data_dir: str, model_id: int) -> tuple[dict, float]:
    con = duck(data_dir)
    rows = con.execute(
        f'SELECT DISTINCT tensor, "values" FROM model_weights WHERE model_id = {model_id}'
    ).fetchall()
    scale = con.execute(f"SELECT input_scale FROM model_registry WHERE model_id = {model_id}").fetchall()[0][0]
    params = {t: np.asarray(v, dtype=np.float64).reshape(SHAPES[t]) for t, v in rows}
    return params, float(scale)


def valid_staged(data_dir: str):
    con = duck(data_dir)
    rows = con.execute(
        """SELECT DISTINCT image_id, data, y_true FROM staged_images
           WHERE data IS NOT NULL AND len(data) = 784
             AND len(list_filter(data, lambda x: x IS NULL OR isnan(x) OR x < 0 OR x > 255)) = 0
           ORDER BY image_id"""
    ).fetchall()
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows], dtype=np.float64)
    return ids, x, [r[2] for r in rows]


def current_valid(data_dir: str, split: str | None = None):
    from convframe.plans.pixels import VALID_SQL

    con = duck(data_dir)
    where = f"WHERE split = '{split}'" if split else ""
    rows = con.execute("WITH" + VALID_SQL + f" SELECT image_id, label, pixels, split, source FROM valid {where} ORDER BY image_id").fetchall()
    ids = np.array([r[0] for r in rows])
    lab = np.array([r[1] for r in rows], dtype=np.int64)
    x = np.array([r[2] for r in rows], dtype=np.float64).reshape(len(rows), 784)
    return ids, lab, x


def forward(params: dict, x: np.ndarray, scale: float, upto: str = "probs") -> np.ndarray:
    spec = N.NetworkSpec(input_scale=scale)
    return N.forward(params, x, spec, upto)
