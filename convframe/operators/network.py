"""The convolutional network's arithmetic on blocks of images, in NumPy.

These kernels run inside Spark tasks on Arrow batches (see
``convframe.operators.scoring`` and ``convframe.operators.training``); Spark
owns all data movement. The network:

    3x3 convolution, stride 1, no padding, kernel not flipped, + ReLU
    2x2 max pool, stride 2 (an odd edge is dropped)
    flatten channels last: index (r * W + c) * C + f
    dense (input, output) + ReLU
    dense (input, output) + softmax

Tensors are held in a dict keyed by the tensor names stored in the weights
table; every kernel is written for a block of rows at a time, so one task
does one matrix product per block instead of per image.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

TENSOR_NAMES = ["conv_kernel", "conv_bias", "hidden_kernel", "hidden_bias", "output_kernel", "output_bias"]


@dataclass(frozen=True)
class NetworkSpec:
    """Architecture parameters; the defaults are the 28x28x1 digit network."""

    height: int = 28
    width: int = 28
    channels: int = 1
    filters: int = 32
    kernel: int = 3
    pool: int = 2
    hidden: int = 100
    classes: int = 10
    input_scale: float = 1.0
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def conv_h(self) -> int:
        return self.height - self.kernel + 1

    @property
    def conv_w(self) -> int:
        return self.width - self.kernel + 1

    @property
    def pool_h(self) -> int:
        return self.conv_h // self.pool

    @property
    def pool_w(self) -> int:
        return self.conv_w // self.pool

    @property
    def input_size(self) -> int:
        return self.height * self.width * self.channels

    @property
    def flat_size(self) -> int:
        return self.pool_h * self.pool_w * self.filters

    def shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "conv_kernel": (self.kernel, self.kernel, self.channels, self.filters),
            "conv_bias": (self.filters,),
            "hidden_kernel": (self.flat_size, self.hidden),
            "hidden_bias": (self.hidden,),
            "output_kernel": (self.hidden, self.classes),
            "output_bias": (self.classes,),
        }


DEFAULT_SPEC = NetworkSpec()


def init_params(spec: NetworkSpec, seed: int, input_range: float = 255.0) -> dict[str, np.ndarray]:
    """He-uniform kernels for the ReLU layers, Glorot-uniform for the output layer, zero biases.

    The convolution kernel's range is divided by the magnitude of its inputs
    (``input_range * input_scale``; 255 for unscaled pixels), which keeps the
    first layer's outputs of order one whatever the pixel scale. For inputs
    already scaled to [0, 1] this is plain He-uniform.
    """
    rng = np.random.default_rng(seed)
    shapes = spec.shapes()
    k = spec.kernel
    fan_conv = k * k * spec.channels
    magnitude = max(input_range * spec.input_scale, 1.0)
    lim_conv = np.sqrt(6.0 / fan_conv) / magnitude
    lim_hidden = np.sqrt(6.0 / spec.flat_size)
    lim_out = np.sqrt(6.0 / (spec.hidden + spec.classes))
    return {
        "conv_kernel": rng.uniform(-lim_conv, lim_conv, shapes["conv_kernel"]).astype(np.float32),
        "conv_bias": np.zeros(shapes["conv_bias"], np.float32),
        "hidden_kernel": rng.uniform(-lim_hidden, lim_hidden, shapes["hidden_kernel"]).astype(np.float32),
        "hidden_bias": np.zeros(shapes["hidden_bias"], np.float32),
        "output_kernel": rng.uniform(-lim_out, lim_out, shapes["output_kernel"]).astype(np.float32),
        "output_bias": np.zeros(shapes["output_bias"], np.float32),
    }


def patches(x: np.ndarray, k: int) -> np.ndarray:
    """(B, H, W, C) -> (B, H-k+1, W-k+1, k*k*C), patch index (i*k + j)*C + ch."""
    b, h, w, c = x.shape
    oh, ow = h - k + 1, w - k + 1
    cols = [x[:, i : i + oh, j : j + ow, :] for i in range(k) for j in range(k)]
    return np.concatenate(cols, axis=-1) if c > 1 else np.stack([col[..., 0] for col in cols], axis=-1)


def conv2d(x: np.ndarray, kernel: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Valid cross-correlation: y[r,c,f] = b[f] + sum x[r+i, c+j, ch] * k[i, j, ch, f]."""
    k = kernel.shape[0]
    p = patches(x, k)
    out = p.reshape(-1, p.shape[-1]) @ kernel.reshape(-1, kernel.shape[-1]) + bias
    return out.reshape(*p.shape[:-1], kernel.shape[-1])


def relu(x: np.ndarray) -> np.ndarray:
    return np.maximum(x, 0)


def _pool_views(a: np.ndarray, pool: int) -> list[np.ndarray]:
    """Strided views of each position of the pool x pool blocks, in row-major order."""
    ph, pw = a.shape[1] // pool, a.shape[2] // pool
    return [a[:, i : ph * pool : pool, j : pw * pool : pool, :] for i in range(pool) for j in range(pool)]


def max_pool2d(a: np.ndarray, pool: int = 2) -> np.ndarray:
    """Max of each pool x pool block per channel, stride pool; odd edges dropped."""
    views = _pool_views(a, pool)
    out = views[0].copy()
    for v in views[1:]:
        np.maximum(out, v, out=out)
    return out


def dense(x: np.ndarray, kernel: np.ndarray, bias: np.ndarray) -> np.ndarray:
    return x @ kernel + bias


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def log_softmax_loss(z: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Per-row cross-entropy ln(sum exp z) - z[y], stable for large logits."""
    mx = z.max(axis=1, keepdims=True)
    lse = mx[:, 0] + np.log(np.exp(z - mx).sum(axis=1))
    return lse - z[np.arange(len(y)), y]


def as_images(flat: np.ndarray, spec: NetworkSpec) -> np.ndarray:
    return flat.reshape(-1, spec.height, spec.width, spec.channels) * spec.input_scale


#: Images whose pooled features are computed at once.
POOL_ROWS = 16


def _pool_patches(x: np.ndarray, spec: NetworkSpec) -> np.ndarray:
    """Convolution patches of all pooled positions as columns, with a last row of ones for the bias.

    Columns run over the places within a pooled block, then over images and blocks.
    """
    k, pool, ph, pw = spec.kernel, spec.pool, spec.pool_h, spec.pool_w
    out = np.ones((k * k * spec.channels + 1, pool, pool, len(x), ph, pw), x.dtype)
    rows = iter(out)
    for i in range(k):
        for j in range(k):
            for c in range(spec.channels):
                row = next(rows)
                for a in range(pool):
                    for b in range(pool):
                        row[a, b] = x[:, i + a : i + a + ph * pool : pool, j + b : j + b + pw * pool : pool, c]
    return out.reshape(len(out), -1)


def _pooled(patch_rows: np.ndarray, params: dict, spec: NetworkSpec) -> tuple[np.ndarray, np.ndarray]:
    """Convolution outputs, one slice for each place in the pooled blocks, and their ReLU-activated maximum."""
    kernel = np.vstack([params["conv_kernel"].reshape(-1, spec.filters), params["conv_bias"][None, :]])
    v = (patch_rows.T @ kernel).reshape(spec.pool**2, -1, spec.flat_size)
    return v, relu(v.max(axis=0))


def forward(params: dict, flat: np.ndarray, spec: NetworkSpec, upto: str = "probs") -> np.ndarray:
    """Run the network on a (B, H*W*C) block up to a named stage.

    Stages: ``conv`` (raw feature maps, flattened channels last), ``pooled``
    (ReLU then max pool, flattened), ``hidden``, ``logits``, ``probs``.
    """
    x = as_images(flat, spec)
    if upto == "conv":
        return conv2d(x, params["conv_kernel"], params["conv_bias"]).reshape(len(flat), -1)
    # A few images at a time stay in the processor's cache between convolution and pooling.
    m = np.empty((len(flat), spec.flat_size), np.result_type(x, params["conv_kernel"]))
    for low in range(0, len(flat), POOL_ROWS):
        m[low : low + POOL_ROWS] = _pooled(_pool_patches(x[low : low + POOL_ROWS], spec), params, spec)[1]
    if upto == "pooled":
        return m
    h = relu(dense(m, params["hidden_kernel"], params["hidden_bias"]))
    if upto == "hidden":
        return h
    z = dense(h, params["output_kernel"], params["output_bias"])
    if upto == "logits":
        return z
    return softmax(z)


def loss_and_grads(params: dict, flat: np.ndarray, y: np.ndarray, spec: NetworkSpec):
    """Summed loss, correct count, summed gradients and row count for one block.

    Gradients are of the *sum* of per-row losses, so blocks from any number
    of workers add up exactly; divide by the global batch size for the mean.
    ReLU passes gradient only where its input is above 0; max pooling routes a
    block's gradient to its first maximum in row-major order.
    """
    loss, correct, g, (active, m, dh) = loss_and_factors(params, flat, y, spec)
    hidden = np.zeros(params["hidden_kernel"].shape, np.result_type(m, dh))
    hidden[active] = m.T @ dh
    return loss, correct, g | {"hidden_kernel": hidden}, len(flat)


def loss_and_factors(params: dict, flat: np.ndarray, y: np.ndarray, spec: NetworkSpec,
                     before_use: Callable[[np.ndarray], None] | None = None):
    """As ``loss_and_grads``, but the hidden kernel's gradient is left as ``(active, m, dh)``.

    It is ``m.T @ dh`` in the rows ``active`` of the kernel and 0 in all others.
    ``m`` and ``dh`` have a row per image, so for small blocks they are far smaller
    than the gradient. ``before_use`` is called with ``active`` before these rows
    are read.
    """
    n = len(flat)
    p = _pool_patches(as_images(flat, spec), spec)
    v, pooled = _pooled(p, params, spec)
    # Inputs that are 0 in the whole block take no part in the hidden layer; with ReLU these are most of them.
    active = np.flatnonzero(pooled.any(axis=0))
    if before_use:
        before_use(active)
    m, kernel = pooled.take(active, axis=1), params["hidden_kernel"].take(active, axis=0)
    hpre = m @ kernel + params["hidden_bias"]
    h = relu(hpre)
    z = h @ params["output_kernel"] + params["output_bias"]

    losses = log_softmax_loss(z, y)
    pred = z.argmax(axis=1)
    correct = int((pred == y).sum())
    prob = softmax(z)
    dz = prob
    dz[np.arange(n), y] -= 1.0

    g = {}
    g["output_kernel"] = h.T @ dz
    g["output_bias"] = dz.sum(axis=0)
    dh = (dz @ params["output_kernel"].T) * (hpre > 0)
    g["hidden_bias"] = dh.sum(axis=0)
    dm = dh @ kernel.T

    # ReLU passes a pooled gradient only where the convolution output was above 0 (then the maximum is too); it
    # goes to the first place of its block that holds the maximum.
    at = np.flatnonzero(m > 0)
    image, column = np.divmod(at, max(1, len(active)))
    block, channel = (a[column] for a in np.divmod(active, spec.filters))
    block += image * (spec.pool_h * spec.pool_w)
    entry, top = block * spec.filters + channel, m.reshape(-1)[at]
    place = np.zeros(len(at), np.int64)
    missed = np.ones(len(at), bool)
    for view in v[:-1]:
        missed &= view.reshape(-1)[entry] != top
        place += missed
    passed, source = dm.reshape(-1)[at], place * (n * spec.pool_h * spec.pool_w) + block
    dk = np.array([np.bincount(channel, row[source] * passed, spec.filters) for row in p])
    g["conv_kernel"] = dk[:-1].reshape(params["conv_kernel"].shape)
    g["conv_bias"] = dk[-1]
    return float(losses.sum()), correct, g, (active, m, dh)


@dataclass
class AdamState:
    """Adam moments and step count (epsilon is added before the bias correction)."""

    m: dict
    v: dict
    t: int = 0

    @classmethod
    def zeros(cls, params: dict) -> "AdamState":
        return cls({k: np.zeros_like(p) for k, p in params.items()}, {k: np.zeros_like(p) for k, p in params.items()})


#: Values that one pass of an Adam step covers; these stay in the processor's cache.
ADAM_BLOCK = 1 << 15
#: Adam steps after which moments that have faded away are set to 0.
FADE_STEPS = 256
#: Below these, moments move no weight; left alone, they would fade into subnormal numbers, which are many times slower.
FADED_M, FADED_V = 1e-25, 1e-30


def _drop_faded(m: np.ndarray, v: np.ndarray) -> None:
    m[np.abs(m) < FADED_M] = 0
    v[v < FADED_V] = 0


def _step_size(t: int, lr: float, beta1: float, beta2: float) -> float:
    return float(lr * np.sqrt(1.0 - beta2**t) / (1.0 - beta1**t))


def _adam_block(w: np.ndarray, g: np.ndarray, m: np.ndarray, v: np.ndarray, size: float, beta1: float, beta2: float,
                eps: float, rows: int) -> None:
    m *= beta1
    step = g * ((1.0 - beta1) / rows)
    m += step
    v *= beta2
    np.square(g, out=step)
    step *= (1.0 - beta2) / rows**2
    v += step
    np.sqrt(v, out=step)
    step += eps
    np.divide(m, step, out=step)
    step *= size
    w -= step


def adam_update(
    params: dict,
    grads: dict,
    state: AdamState,
    lr: float = 0.001,
    beta1: float = 0.9,
    beta2: float = 0.999,
    eps: float = 1e-7,
    rows: int = 1,
) -> None:
    """One in-place Adam step: w -= lr * sqrt(1-b2^t)/(1-b1^t) * m / (sqrt(v) + eps).

    ``grads`` are mean gradients, or sums over ``rows`` rows.
    """
    state.t += 1
    size = _step_size(state.t, lr, beta1, beta2)
    for k, w in params.items():
        flat = [a.reshape(-1) for a in (w, np.asarray(grads[k], dtype=w.dtype), state.m[k], state.v[k])]
        for low in range(0, w.size, ADAM_BLOCK):
            own, g, m, v = (a[low : low + ADAM_BLOCK] for a in flat)
            if state.t % FADE_STEPS == 0:
                _drop_faded(m, v)
            _adam_block(own, g, m, v, size, beta1, beta2, eps, rows)


class IdleRowsAdam:
    """Adam steps as by ``adam_update``, in which rows of the hidden kernel without a gradient wait until they are needed.

    Without gradients, a weight moves on by its fading momentum alone. After k such steps it has moved by

        sum over i = 1..k of  c(i) * m / (d(i) * sqrt(v) + eps)  with  c(i) = size(t+i) * b1^i,  d(i) = b2^(i/2)

    As d hardly changes while c has not faded, that is C * m / (D * sqrt(v) + eps) with C = sum of c and
    C / D = sum of c / d. It is exact where either sqrt(v) or eps outweighs the other, and else to a
    hundred-thousandth of the move. C and D are the same for all weights that wait since one step. With betas for
    which this does not hold, no row waits.

    Moments are kept divided by b1^steps and b2^steps meanwhile, so that they need no change while a row waits.
    Call ``refresh`` before rows are read, and ``settle`` before the whole kernel or any moments are.
    """

    def __init__(self, params: dict, state: AdamState, lr: float = 0.001, beta1: float = 0.9, beta2: float = 0.999,
                 eps: float = 1e-7):
        self.params, self.state, self.settings = params, state, (lr, beta1, beta2, eps)
        self.waits = 0.9 <= beta1 <= 0.95 and beta2 >= 0.999
        self.small = {k: w for k, w in params.items() if k != "hidden_kernel"}
        self.kernel = params["hidden_kernel"], state.m["hidden_kernel"], state.v["hidden_kernel"]
        self.block = max(1, ADAM_BLOCK // self.kernel[0].shape[1])
        #: Steps since all rows were settled, and how many of them each row has had.
        self.steps, self.had = 0, np.zeros(len(self.kernel[0]), np.int64)
        idle = np.arange(FADE_STEPS + 1)
        self.fading = beta1**idle, beta1**idle / beta2 ** (idle / 2)
        #: The sums of c and of c / d for rows that wait since each step.
        self.sums = np.zeros((2, FADE_STEPS + 1))

    def refresh(self, rows: np.ndarray) -> None:
        """Make up for the steps that ``rows`` of the hidden kernel have waited."""
        rows = rows[self.had[rows] < self.steps]
        if not len(rows):
            return
        _, beta1, beta2, eps = self.settings
        since, (total, ratio) = np.arange(self.steps), self.sums[:, : self.steps]
        numerator = (total * beta1**since).astype(self.kernel[0].dtype)
        root_factor = (total / ratio * beta2 ** (since / 2)).astype(self.kernel[0].dtype)
        for low in range(0, len(rows), self.block):
            own = rows[low : low + self.block]
            w, m, v = (a.take(own, axis=0) for a in self.kernel)
            np.sqrt(v, out=v)
            v *= root_factor[self.had[own], None]
            v += eps
            m /= v
            m *= numerator[self.had[own], None]
            w -= m
            self.kernel[0][own] = w
        self.had[rows] = self.steps

    def step(self, grads: dict, active: np.ndarray, rows: int = 1) -> None:
        """One step; ``grads`` has the rows ``active`` of the hidden kernel's gradient, which is 0 in all others."""
        lr, beta1, beta2, eps = self.settings
        if not self.waits:
            hidden = np.zeros_like(self.kernel[0])
            hidden[active] = grads["hidden_kernel"]
            adam_update(self.params, grads | {"hidden_kernel": hidden}, self.state, lr, beta1, beta2, eps, rows)
            return
        self.refresh(active)
        self.state.t += 1
        self.steps += 1
        size = _step_size(self.state.t, lr, beta1, beta2)
        for total, fading in zip(self.sums, self.fading, strict=True):
            total[: self.steps] += size * fading[self.steps : 0 : -1]
        for name, w in self.small.items():
            _adam_block(w, np.asarray(grads[name], w.dtype), self.state.m[name], self.state.v[name], size, beta1, beta2, eps,
                        rows)
        to_m = (1.0 - beta1) / rows / beta1**self.steps
        to_v = (1.0 - beta2) / rows**2 / beta2**self.steps
        root = beta2 ** (self.steps / 2)
        for low in range(0, len(active), self.block):
            own, g = active[low : low + self.block], grads["hidden_kernel"][low : low + self.block]
            w, m, v = (a.take(own, axis=0) for a in self.kernel)
            part = g * to_m
            m += part
            np.square(g, out=part)
            part *= to_v
            v += part
            self.kernel[1][own], self.kernel[2][own] = m, v
            np.sqrt(v, out=v)
            v += eps / root
            m /= v
            m *= size * beta1**self.steps / root
            w -= m
            self.kernel[0][own] = w
        self.had[active] = self.steps
        if self.steps == FADE_STEPS:
            self.settle()

    def settle(self) -> None:
        """Bring all rows and moments up to date."""
        self.refresh(np.arange(len(self.had)))
        _, m, v = self.kernel
        m *= self.settings[1] ** self.steps
        v *= self.settings[2] ** self.steps
        for name in self.params:
            _drop_faded(self.state.m[name], self.state.v[name])
        self.steps = 0
        self.had[:] = 0
        self.sums[:] = 0
