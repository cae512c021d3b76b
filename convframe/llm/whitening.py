"""Whitened embeddings on their leading principal components, found by a block Jacobi-Davidson method.

The covariance matrix is never formed. Its products with a few vectors at a time
are computed over the centred rows where they lie and added up in a tree, so a
pass costs rows times width, also for wide vectors. The driver keeps a small
basis: it solves the eigenproblem within the basis, measures each pair's residual,
locks leading pairs whose residual is down to rounding error, and widens the basis
by corrections for the rest. A correction solves the projected equation
``(I - QQ')(A - theta I)(I - QQ') t = -r`` by a few steps of MINRES; the steps of all
pairs share each distributed product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convframe.llm.textops import arrow_schema, saved
from convframe.operators.reduction import tree_sum
from convframe.operators.vectors import to_matrix
from convframe.session import ship_package
from convframe.sources.tables import table_path

#: Residuals up to this share of the largest eigenvalue are rounding errors.
ROUNDING = 256 * np.finfo(float).eps
#: Eigenvalues up to this share of the largest one can't be told from zero.
ZERO = 1e-12
#: Entries beyond this size would not leave room for exact sums.
LARGEST = 2.0**40

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, rhs: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system per column after ``steps`` shared products."""
    norm = np.linalg.norm(rhs, axis=0)
    x, w, w_old, v_old = (np.zeros_like(rhs) for _ in range(4))
    v = rhs / np.where(norm > 0, norm, 1)
    left, beta = norm, np.zeros_like(norm)
    c = c_old = np.ones_like(norm)
    s = s_old = np.zeros_like(norm)
    for _ in range(steps):
        new = product(v)
        alpha = np.sum(v * new, 0)
        new = new - alpha * v - beta * v_old
        grown = np.linalg.norm(new, axis=0)
        delta = c * alpha - c_old * s * beta
        rho = np.hypot(delta, grown)
        live = rho > 0
        rho = np.where(live, rho, 1)
        w, w_old = (v - s_old * beta * w_old - (s * alpha + c_old * c * beta) * w) / rho, w
        c_old, s_old, c, s = c, s, np.where(live, delta / rho, 1), np.where(live, grown / rho, 0)
        x = x + np.where(live, c * left, 0) * w
        left = -s * left
        v_old, v, beta = v, new / np.where(grown > 0, grown, 1), grown
    return x


def _orthonormal(new: np.ndarray, against: np.ndarray) -> np.ndarray:
    """Unit vectors for what ``new`` adds to the orthonormal columns of ``against``."""
    for _ in range(2):
        new = new - against @ (against.T @ new)
        size = np.linalg.norm(new, axis=0)
        new = new[:, size > 0] / size[size > 0]
        u, s, _ = np.linalg.svd(new, full_matrices=False)
        new = u[:, s > 1e-10 * s.max(initial=0)]
    return new


def leading_eigenpairs(product: Product, width: int, k: int, inner_steps: int = 4, max_rounds: int = 200,
                       seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and unit eigenvectors of a symmetric operator without negative ones.

    ``product`` applies the operator to the columns of a (width, m) matrix.
    Raises ``ArithmeticError`` if a residual stays above rounding error for
    ``max_rounds`` rounds.
    """
    k = min(k, width)
    locked, values = np.empty((width, 0)), np.empty(0)
    basis = _orthonormal(np.random.default_rng(seed).normal(size=(width, k)), locked)
    image = product(basis)
    largest = 0.0
    for _ in range(max_rounds):
        small = basis.T @ image
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        largest = max(largest, theta.max(initial=0))
        wanted = min(k - len(values), len(theta))
        residual = image[:, :wanted] - basis[:, :wanted] * theta[:wanted]
        residual -= locked @ (locked.T @ residual)
        open_pairs = np.linalg.norm(residual, axis=0) > ROUNDING * largest
        # Only pairs before the first open one are certain to be the largest that are left.
        done = int(np.argmax(open_pairs)) if open_pairs.any() else wanted
        locked, values = np.hstack([locked, basis[:, :done]]), np.append(values, theta[:done])
        if len(values) == k:
            order = np.argsort(-values, kind="stable")
            return np.maximum(values[order], 0), locked[:, order]
        # A full basis starts again from its best vectors.
        keep = slice(done, done + 2 * k)
        basis, image, theta = basis[:, keep], image[:, keep], theta[keep]
        chosen = np.flatnonzero(open_pairs) - done
        pair, shift = basis[:, chosen], theta[chosen]

        def project(t: np.ndarray, pair: np.ndarray = pair) -> np.ndarray:
            t = t - locked @ (locked.T @ t)
            return t - pair * np.sum(pair * t, 0)

        def shifted(t: np.ndarray, shift: np.ndarray = shift) -> np.ndarray:
            t = project(t)
            return project(product(t) - t * shift)

        correction = minres(shifted, project(-residual[:, chosen + done]), inner_steps)
        new = _orthonormal(correction, np.hstack([locked, basis]))
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(len(values)).normal(size=(width, k)), np.hstack([locked, basis]))
        if new.shape[1]:
            basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    raise ArithmeticError(f"{k - len(values)} of {k} eigenpairs have not converged in {max_rounds} rounds")


def usable_vectors(df: DataFrame, vec_col: str, largest: float = LARGEST) -> DataFrame:
    """Rows whose vector can be used: not null, all entries finite and at most ``largest`` in size, of the most common length.

    Of equally common lengths the largest counts.
    """
    fine = F.col(vec_col).isNotNull() & F.forall(
        vec_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) <= largest), F.lit(False)))
    rows = df.where(fine)
    lengths = rows.groupBy(F.size(vec_col).alias("width")).count().orderBy(F.desc("count"), F.desc("width"))
    width = lengths.first()
    return rows.where(F.size(vec_col) == (width.width if width else 0))


class CentredRows:
    """Passes over integer vectors with their exact mean subtracted."""

    def __init__(self, rows: DataFrame, vec_col: str) -> None:
        self.rows, self.col = rows.select(vec_col), vec_col
        first = rows.select(F.size(vec_col)).first()
        self.width = first[0] if first else 0
        width = self.width

        def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                x = to_matrix(batch.column(0), width, np.int64)
                # Two halves, so that neither sum can overflow.
                yield np.array([len(x)]), (x >> 24).sum(0), (x & 0xFFFFFF).sum(0)

        n, high, low = tree_sum(self.rows, halves, [(1,), (width,), (width,)], np.int64)
        self.n = int(n[0])
        self.sums = [(int(h) << 24) + int(s) for h, s in zip(high, low, strict=True)]
        self.whole = np.array([s // self.n for s in self.sums], np.int64) if self.n else np.zeros(width, np.int64)
        self.part = np.array([s % self.n for s in self.sums], np.int64) if self.n else np.zeros(width, np.int64)

    def fold(self, fn: Callable[[np.ndarray], tuple[np.ndarray, ...]], shapes: list[tuple[int, ...]]) -> list[np.ndarray]:
        """Sums over all rows of what ``fn`` makes of a matrix of centred rows."""
        whole, fraction, width = self.whole, self.part / max(1, self.n), self.width

        def centred(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                yield fn((to_matrix(batch.column(0), width, np.int64) - whole) - fraction)

        return tree_sum(self.rows, centred, shapes)

    def product(self, vectors: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``vectors``, from one pass over the rows."""
        return self.fold(lambda x: (x.T @ (x @ vectors),), [vectors.shape])[0] / self.n


def _squared_deviations(x: np.ndarray, n: int, whole: np.ndarray, part: np.ndarray) -> list[int | None]:
    """Sums over the columns of ``(n * x - sums) ** 2``, exact; None where one does not fit 64 bits."""
    away = x - whole
    near = np.square(n * away.astype(float) - part).sum(1)
    exact: list[int | None] = [None] * len(x)
    for row in np.flatnonzero(near < 2.0**62):
        exact[row] = int(np.square(n * away[row] - part).sum())
    for row in np.flatnonzero((near >= 2.0**62) & (near < 2.0**63 * (1 + 1e-9))):
        value = sum((n * int(a) - int(b)) ** 2 for a, b in zip(away[row], part, strict=True))
        exact[row] = value if value < 2**63 else None
    return exact


def whiten(rows: DataFrame, vec_col: str, k: int = 32, keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """Every row of integer vectors on each of the ``k`` leading components, scaled to unit variance.

    ``rows`` should be a written table, as it is read once per product. Columns:
    those of ``keep``, component (from 1), n (rows), deviation (squared distance
    from the mean times n squared; null beyond 64 bits), whitened, explained (the
    component's share of all variance) and identity_error (how far the
    covariance of all whitened columns is from the identity, at most). Along
    components without variance, as with equal rows or fewer rows than
    components, whitened is null. Repeated rows count each. No rows give no rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    data = CentredRows(rows, vec_col)
    k = min(k, data.width)
    values, vectors, trace = np.zeros(k), np.zeros((data.width, k)), 0.0
    if data.n and data.width:
        trace = float(data.fold(lambda x: (np.square(x).sum(),), [()])[0]) / data.n
        values, vectors = leading_eigenpairs(data.product, data.width, k)
    real = values > ZERO * values.max(initial=0)
    scaled = vectors / np.sqrt(np.where(real, values, 1))
    error = None
    if real.any():
        used = scaled[:, real]
        gram = data.fold(lambda x: ((x @ used).T @ (x @ used),), [(used.shape[1],) * 2])[0]
        error = float(np.abs(gram / data.n - np.eye(used.shape[1])).max())
    explained = [float(v / trace) if trace else None for v in values]
    n, width, whole, part = data.n, data.width, data.whole, data.part
    schema = T.StructType([
        *(rows.schema[c] for c in keep), T.StructField("component", T.IntegerType()), T.StructField("n", T.LongType()),
        T.StructField("deviation", T.LongType()), T.StructField("whitened", T.DoubleType()),
        T.StructField("explained", T.DoubleType()), T.StructField("identity_error", T.DoubleType())])
    arrow = arrow_schema(schema)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                own = batch.slice(start, 1024)
                x = to_matrix(own.column(len(keep)), width, np.int64)
                white = ((x - whole) - part / n) @ scaled
                row = np.repeat(np.arange(len(x)), k)
                unknown = np.tile(~real, len(x))
                yield pa.RecordBatch.from_arrays([
                    *(own.column(i).take(pa.array(row)) for i in range(len(keep))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array([n] * len(row), pa.int64()),
                    pa.array(_squared_deviations(x, n, whole, part), pa.int64()).take(pa.array(row)),
                    pa.array(white.ravel(), mask=unknown), pa.array(explained * len(x), pa.float64()),
                    pa.array([error] * len(row), pa.float64())], schema=arrow)

    return rows.select(*keep, vec_col).mapInArrow(project, schema)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``embeddings`` table, in steps of 1/64, whitened on its 32 leading components.

    Vectors that are null or hold null or non-finite entries are left out.
    """
    table = usable_vectors(spark.read.parquet(table_path(data_dir, "embeddings")), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")).cast("long") + 1_000_000)
    return whiten(saved(table.select("vec_id", steps.alias("steps")), "embedding-steps"), "steps")
