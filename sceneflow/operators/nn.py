"""NumPy forward and backward passes for the two stored architectures.

Weight layout (flat, layer by layer, kernel then biases):

* ``mlp``: dense kernels ``in x out`` stored input-major (``i*out + j``),
  ReLU on hidden layers, softmax on the last.
* ``cnn`` at side S: conv 3x3x3->32, ReLU, max-pool 2, conv 3x3x32->64, ReLU,
  max-pool 2, flatten in (y, x, channel) order, dense->64, ReLU, dense->K.
  Convolutions are unpadded, stride 1; conv kernels are stored (ky, kx, in, out).

These run inside Spark tasks on Arrow batches; the driver only ever holds
weight vectors.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def cnn_shapes(size: int, k: int) -> list[tuple[int, ...]]:
    p = ((size - 2) // 2 - 2) // 2
    flat = p * p * 64
    return [(3, 3, 3, 32), (32,), (3, 3, 32, 64), (64,), (flat, 64), (64,), (64, k), (k,)]


def mlp_shapes(layers: list[int]) -> list[tuple[int, ...]]:
    out: list[tuple[int, ...]] = []
    for i, o in zip(layers[:-1], layers[1:]):
        out += [(i, o), (o,)]
    return out


def shapes_for(kind: str, size: int, layers: list[int] | None, k: int) -> list[tuple[int, ...]]:
    if kind == "mlp":
        return mlp_shapes(list(layers))
    if kind == "cnn":
        return cnn_shapes(int(size), int(k))
    raise ValueError(f"unknown model kind {kind!r}")


def unflatten(weights: np.ndarray, shapes: list[tuple[int, ...]]) -> list[np.ndarray]:
    params, at = [], 0
    for s in shapes:
        n = int(np.prod(s))
        params.append(weights[at : at + n].reshape(s))
        at += n
    if at != weights.size:
        raise ValueError(f"expected {at} weights, got {weights.size}")
    return params


def flatten(params: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([p.reshape(-1) for p in params])


def glorot_init(shapes: list[tuple[int, ...]], rng: np.random.Generator) -> list[np.ndarray]:
    """Glorot-uniform kernels and zero biases."""
    params = []
    for s in shapes:
        if len(s) == 1:
            params.append(np.zeros(s))
            continue
        if len(s) == 4:
            recept = s[0] * s[1]
            fan_in, fan_out = recept * s[2], recept * s[3]
        else:
            fan_in, fan_out = s
        lim = np.sqrt(6.0 / (fan_in + fan_out))
        params.append(rng.uniform(-lim, lim, size=s))
    return params


def softmax_rows(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


# ---------------------------------------------------------------- layers


def _conv_forward(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    # x: (n, h, w, c); patches: (n, h-2, w-2, 3, 3, c) in (ky, kx, c) order
    patches = sliding_window_view(x, (3, 3), axis=(1, 2)).transpose(0, 1, 2, 4, 5, 3)
    n, oh, ow = patches.shape[:3]
    cols = patches.reshape(n * oh * ow, -1)
    out = cols @ w.reshape(-1, w.shape[-1]) + b
    return out.reshape(n, oh, ow, -1), cols


def _conv_backward(dout: np.ndarray, cols: np.ndarray, x_shape, w: np.ndarray):
    n, oh, ow, co = dout.shape
    d2 = dout.reshape(-1, co)
    dw = (cols.T @ d2).reshape(w.shape)
    db = d2.sum(axis=0)
    dcols = (d2 @ w.reshape(-1, co).T).reshape(n, oh, ow, 3, 3, x_shape[3])
    dx = np.zeros(x_shape)
    for ky in range(3):
        for kx in range(3):
            dx[:, ky : ky + oh, kx : kx + ow, :] += dcols[:, :, :, ky, kx, :]
    return dx, dw, db


def _pool_forward(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n, h, w, c = x.shape
    ph, pw = h // 2, w // 2
    xc = x[:, : 2 * ph, : 2 * pw, :].reshape(n, ph, 2, pw, 2, c)
    out = xc.max(axis=(2, 4))
    mask = xc == out[:, :, None, :, None, :]
    # keep one winner per window so gradients are not duplicated on ties
    first = np.cumsum(np.cumsum(mask, axis=2), axis=4) == 1
    mask = mask & first
    return out, mask


def _pool_backward(dout: np.ndarray, mask: np.ndarray, x_shape) -> np.ndarray:
    n, h, w, c = x_shape
    ph, pw = dout.shape[1], dout.shape[2]
    dxc = mask * dout[:, :, None, :, None, :]
    dx = np.zeros(x_shape)
    dx[:, : 2 * ph, : 2 * pw, :] = dxc.reshape(n, 2 * ph, 2 * pw, c)
    return dx


# ---------------------------------------------------------------- models


def mlp_logits(params: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    h = x
    n_layers = len(params) // 2
    for li in range(n_layers):
        h = h @ params[2 * li] + params[2 * li + 1]
        if li < n_layers - 1:
            h = np.maximum(h, 0.0)
    return h


def cnn_logits(params: list[np.ndarray], x: np.ndarray, size: int) -> np.ndarray:
    w1, b1, w2, b2, w3, b3, w4, b4 = params
    a = x.reshape(-1, size, size, 3)
    a, _ = _conv_forward(a, w1, b1)
    a, _ = _pool_forward(np.maximum(a, 0.0))
    a, _ = _conv_forward(a, w2, b2)
    a, _ = _pool_forward(np.maximum(a, 0.0))
    a = a.reshape(a.shape[0], -1)
    a = np.maximum(a @ w3 + b3, 0.0)
    return a @ w4 + b4


def logits(kind: str, params: list[np.ndarray], x: np.ndarray, size: int) -> np.ndarray:
    if kind == "mlp":
        return mlp_logits(params, x)
    return cnn_logits(params, x, size)


def mlp_loss_grad(params, x, y, rng=None, dropout=0.0):
    """Mean cross-entropy and its gradient for an MLP."""
    acts = [x]
    h = x
    n_layers = len(params) // 2
    for li in range(n_layers):
        h = h @ params[2 * li] + params[2 * li + 1]
        if li < n_layers - 1:
            h = np.maximum(h, 0.0)
        acts.append(h)
    p = softmax_rows(h)
    n = x.shape[0]
    loss = -np.mean(np.log(np.clip(p[np.arange(n), y], 1e-12, None)))
    d = p.copy()
    d[np.arange(n), y] -= 1.0
    d /= n
    grads = [None] * len(params)
    for li in reversed(range(n_layers)):
        a_in = acts[li]
        grads[2 * li] = a_in.T @ d
        grads[2 * li + 1] = d.sum(axis=0)
        if li > 0:
            d = (d @ params[2 * li].T) * (acts[li] > 0)
    return loss, grads, p


def cnn_loss_grad(params, x, y, size, rng=None, dropout=0.5):
    """Mean cross-entropy and gradient for the CNN; dropout after dense 64."""
    w1, b1, w2, b2, w3, b3, w4, b4 = params
    n = x.shape[0]
    a0 = x.reshape(n, size, size, 3)
    z1, cols1 = _conv_forward(a0, w1, b1)
    r1 = np.maximum(z1, 0.0)
    p1, m1 = _pool_forward(r1)
    z2, cols2 = _conv_forward(p1, w2, b2)
    r2 = np.maximum(z2, 0.0)
    p2, m2 = _pool_forward(r2)
    f = p2.reshape(n, -1)
    z3 = f @ w3 + b3
    r3 = np.maximum(z3, 0.0)
    if dropout and rng is not None:
        keep = (rng.random(r3.shape) >= dropout) / (1.0 - dropout)
    else:
        keep = np.ones_like(r3)
    d3 = r3 * keep
    z4 = d3 @ w4 + b4
    p = softmax_rows(z4)
    loss = -np.mean(np.log(np.clip(p[np.arange(n), y], 1e-12, None)))
    g = p.copy()
    g[np.arange(n), y] -= 1.0
    g /= n
    gw4 = d3.T @ g
    gb4 = g.sum(axis=0)
    gd3 = g @ w4.T
    gz3 = gd3 * keep * (z3 > 0)
    gw3 = f.T @ gz3
    gb3 = gz3.sum(axis=0)
    gp2 = (gz3 @ w3.T).reshape(p2.shape)
    gr2 = _pool_backward(gp2, m2, r2.shape)
    gz2 = gr2 * (z2 > 0)
    gp1, gw2, gb2 = _conv_backward(gz2, cols2, p1.shape, w2)
    gr1 = _pool_backward(gp1, m1, r1.shape)
    gz1 = gr1 * (z1 > 0)
    _, gw1, gb1 = _conv_backward(gz1, cols1, a0.shape, w1)
    return loss, [gw1, gb1, gw2, gb2, gw3, gb3, gw4, gb4], p


def adam_step(params, grads, m, v, t, lr=0.001, b1=0.9, b2=0.999, eps=1e-7):
    """One Adam update in place; ``t`` is the 1-based step count."""
    for i in range(len(params)):
        m[i] = b1 * m[i] + (1 - b1) * grads[i]
        v[i] = b2 * v[i] + (1 - b2) * grads[i] ** 2
        mhat = m[i] / (1 - b1**t)
        vhat = v[i] / (1 - b2**t)
        params[i] -= lr * mhat / (np.sqrt(vhat) + eps)
