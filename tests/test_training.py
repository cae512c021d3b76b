"""Gradients, Adam, batching and training: finite differences, invariance across workers, resume, learning."""

from __future__ import annotations

import threading

import numpy as np
import pytest

import bruteforce as B
from convframe.operators import network as N


def test_gradients_match_finite_differences():
    spec = N.NetworkSpec(height=6, width=7, channels=2, filters=3, hidden=4, classes=3, input_scale=0.5)
    rng = np.random.default_rng(0)
    params = {k: rng.normal(size=s) for k, s in spec.shapes().items()}
    x = rng.normal(size=(5, spec.input_size))
    y = rng.integers(0, 3, 5)
    _, _, g, _ = N.loss_and_grads(params, x, y, spec)

    def loss(p):
        return N.log_softmax_loss(N.forward(p, x, spec, "logits"), y).sum()

    for name, arr in params.items():
        for idx in list(np.ndindex(arr.shape))[:40]:
            hi = {k: v.copy() for k, v in params.items()}
            lo = {k: v.copy() for k, v in params.items()}
            hi[name][idx] += 1e-6
            lo[name][idx] -= 1e-6
            assert (loss(hi) - loss(lo)) / 2e-6 == pytest.approx(g[name][idx], abs=1e-5)


def test_max_pool_gradient_goes_to_first_maximum():
    spec = N.NetworkSpec(height=3, width=3, channels=1, filters=1, kernel=1, pool=2, hidden=1, classes=2)
    params = {"conv_kernel": np.ones((1, 1, 1, 1)), "conv_bias": np.zeros(1), "hidden_kernel": np.ones((1, 1)),
              "hidden_bias": np.zeros(1), "output_kernel": np.array([[1.0, -1.0]]), "output_bias": np.zeros(2)}
    x = np.array([[5.0, 5.0, 0, 5.0, 5.0, 0, 0, 0, 0]])
    _, _, g, _ = N.loss_and_grads(params, x, np.array([1]), spec)
    # Only the first of the four tied pixels receives gradient, so the kernel gradient is 5 x one pixel's share.
    dk = g["conv_kernel"].item()
    _, _, g2, _ = N.loss_and_grads(params, np.array([[5.0, 0, 0, 0, 0, 0, 0, 0, 0]]), np.array([1]), spec)
    assert dk == pytest.approx(g2["conv_kernel"].item())


def test_adam_first_step_values():
    p = {"w": np.zeros(3)}
    st = N.AdamState.zeros(p)
    N.adam_update(p, {"w": np.array([0.5, 1e-6, 0.0])}, st)
    np.testing.assert_allclose(p["w"], [-0.000999994, -0.000240253, 0.0], atol=1e-9)


def test_adam_takes_summed_gradients():
    rng = np.random.default_rng(3)
    mean, summed = {"w": np.zeros(70_000)}, {"w": np.zeros(70_000)}
    states = N.AdamState.zeros(mean), N.AdamState.zeros(summed)
    for _ in range(3):
        g = rng.normal(size=70_000)
        N.adam_update(mean, {"w": g / 16}, states[0])
        N.adam_update(summed, {"w": g}, states[1], rows=16)
    np.testing.assert_allclose(summed["w"], mean["w"], rtol=1e-9)


def test_adam_moments_do_not_fade_into_subnormal_numbers():
    """Arithmetic on subnormal numbers is many times slower, and most weights see no gradient for hundreds of steps."""
    params = {"w": np.ones(3, np.float32)}
    adam, tiny = N.AdamState.zeros(params), np.finfo(np.float32).tiny
    N.adam_update(params, {"w": np.array([1e-3, 1e-3, 0.0])}, adam)
    for _ in range(1200):
        N.adam_update(params, {"w": np.array([0.0, 1e-3, 0.0])}, adam)
        assert not any(((a["w"] != 0) & (np.abs(a["w"]) < tiny)).any() for a in (adam.m, adam.v))
    assert adam.m["w"][0] == 0 and adam.m["w"][1] == pytest.approx(1e-3, rel=1e-4)


@pytest.mark.parametrize("beta2", [0.999, 0.9])
def test_rows_that_wait_for_a_gradient_end_where_adam_moves_them(beta2):
    """Some rows wait for one step, some for hundreds; for tiny gradients epsilon counts. A wait moves a weight by up to 0.03."""
    rng = np.random.default_rng(6)
    start = {"hidden_kernel": rng.normal(size=(40, 3)), "hidden_bias": np.zeros(3)}
    plain, waiting = ({k: v.copy() for k, v in start.items()} for _ in range(2))
    states = N.AdamState.zeros(plain), N.AdamState.zeros(waiting)
    idle = N.IdleRowsAdam(waiting, states[1], beta2=beta2)
    chance, scale = np.geomspace(0.002, 1, 40), 10.0 ** rng.integers(-8, 1, (40, 3))
    for _ in range(N.FADE_STEPS + 150):
        active = np.flatnonzero(rng.random(40) < chance)
        grads = {"hidden_kernel": np.zeros((40, 3)), "hidden_bias": rng.normal(size=3)}
        grads["hidden_kernel"][active] = rng.normal(size=(len(active), 3)) * scale[active]
        idle.refresh(active)
        np.testing.assert_allclose(waiting["hidden_kernel"][active], plain["hidden_kernel"][active], rtol=0, atol=3e-7)
        N.adam_update(plain, grads, states[0], beta2=beta2)
        idle.step(grads | {"hidden_kernel": grads["hidden_kernel"][active]}, active)
    idle.settle()
    for k in start:
        np.testing.assert_allclose(waiting[k], plain[k], rtol=0, atol=3e-7)
        np.testing.assert_allclose(states[1].m[k], states[0].m[k], rtol=1e-6, atol=1e-20)
        np.testing.assert_allclose(states[1].v[k], states[0].v[k], rtol=1e-6, atol=1e-20)


def test_training_goes_on_from_a_checkpoint_as_if_it_had_not_stopped():
    """A checkpoint holds settled weights and moments, so rows that waited before it end where they would have."""
    rng = np.random.default_rng(8)
    whole = {"hidden_kernel": rng.normal(size=(30, 4))}
    state = N.AdamState.zeros(whole)
    plain, plain_state = {"hidden_kernel": whole["hidden_kernel"].copy()}, N.AdamState.zeros(whole)
    for _ in range(2):
        # Each epoch starts anew from what the one before has saved.
        idle = N.IdleRowsAdam(whole, state)
        for _ in range(70):
            active = np.flatnonzero(rng.random(30) < 0.2)
            grad = np.zeros((30, 4))
            grad[active] = rng.normal(size=(len(active), 4))
            idle.step({"hidden_kernel": grad[active]}, active)
            N.adam_update(plain, {"hidden_kernel": grad}, plain_state)
        idle.settle()
        assert state.t == plain_state.t
        np.testing.assert_allclose(whole["hidden_kernel"], plain["hidden_kernel"], rtol=0, atol=3e-7)
        np.testing.assert_allclose(state.m["hidden_kernel"], plain_state.m["hidden_kernel"], rtol=1e-6, atol=1e-20)


def test_a_step_leaves_rows_without_gradient_alone():
    params = {"hidden_kernel": np.ones((3, 2), np.float32)}
    idle = N.IdleRowsAdam(params, N.AdamState.zeros(params))
    idle.step({"hidden_kernel": np.ones((3, 2), np.float32)}, np.arange(3))
    before = params["hidden_kernel"].copy()
    idle.step({"hidden_kernel": np.ones((1, 2), np.float32)}, np.array([1]))
    assert (params["hidden_kernel"] == before).all(axis=1).tolist() == [True, False, True]
    idle.settle()
    assert (params["hidden_kernel"] < before).all()


def test_gradient_of_a_block_with_inactive_inputs_matches_finite_differences():
    spec = N.NetworkSpec(height=8, width=8, filters=4, hidden=5, classes=3)
    rng = np.random.default_rng(5)
    params = {k: rng.normal(size=s) for k, s in spec.shapes().items()}
    params["conv_bias"] = np.array([-100.0, 0.1, -100.0, 0.2])
    x, y = rng.normal(size=(6, spec.input_size)), np.arange(6) % 3
    assert (N.forward(params, x, spec, "pooled").max(axis=0) == 0).mean() >= 0.5
    _, _, grads, _ = N.loss_and_grads(params, x, y, spec)
    for name, g in grads.items():
        at = tuple(rng.integers(0, n) for n in g.shape)
        losses = []
        for shift in (1e-6, -1e-6):
            moved = {k: v.copy() for k, v in params.items()}
            moved[name][at] += shift
            losses.append(N.loss_and_grads(moved, x, y, spec)[0])
        assert g[at] == pytest.approx((losses[0] - losses[1]) / 2e-6, rel=1e-4, abs=1e-6)


def test_forward_pass_in_small_blocks_matches_the_layers():
    spec = N.NetworkSpec(height=9, width=8, channels=2, filters=3, hidden=5, classes=4, pool=3)
    rng = np.random.default_rng(4)
    params = {k: rng.normal(size=s) for k, s in spec.shapes().items()}
    x = rng.normal(size=(2 * N.POOL_ROWS + 1, spec.input_size))
    conv = N.conv2d(N.as_images(x, spec), params["conv_kernel"], params["conv_bias"])
    np.testing.assert_allclose(N.forward(params, x, spec, "pooled"), N.max_pool2d(N.relu(conv), 3).reshape(len(x), -1))


def _no_job_for_a_batch(*_):
    raise AssertionError("a batch was trained as a job of its own")
