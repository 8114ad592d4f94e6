"""A gated recurrent language model in numpy, with class-factored output.

The model reads units: frequent words stand for themselves, all others for
the bucket of their ending. The output is factored, first the class of the
next unit, then the unit within its class, so a step costs about twice the
square root of the number of units. Training is truncated back-propagation
over windows; scoring carries each text's state from window to window, so a
text is scored whole whatever its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN = 16
WINDOW = 16
LANES = 1024


@dataclass
class RecurrentModel:
    """Weights by name, which unit ends a text, and how many units each round of training read."""

    weight: dict[str, np.ndarray]
    class_size: int
    end: int
    learned: int = 0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def new_model(frequency: np.ndarray, end: int, hidden: int = HIDDEN, seed: int = 1) -> RecurrentModel:
    """Small random weights; biases start at the units' frequencies. Units must come in order of frequency."""
    units = len(frequency)
    size = int(np.ceil(np.sqrt(units)))
    classes = -(-units // size)
    rng = np.random.default_rng(seed)
    padded = np.zeros(classes * size)
    padded[:units] = frequency + 1
    share = np.log(np.maximum(padded.reshape(classes, size), 1e-9))

    def start(*shape: int, scale: float = 0.1) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    return RecurrentModel({
        "input": start(units, 3 * hidden), "state": start(hidden, 3 * hidden, scale=hidden ** -0.5),
        "class": start(hidden, classes), "class_bias": np.log(padded.reshape(classes, size).sum(1)).astype(np.float32),
        "unit": start(classes, hidden, size), "unit_bias": share.astype(np.float32)}, size, end)


def _step(w: dict[str, np.ndarray], unit: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """One gated step: new state, and the gates that the way back needs."""
    k = h.shape[1]
    x, s = w["input"][unit], h @ w["state"]
    gates = _sigmoid(x[:, :2 * k] + s[:, :2 * k])
    keep, reset = gates[:, :k], gates[:, k:]
    new = np.tanh(x[:, 2 * k:] + reset * s[:, 2 * k:])
    return new + keep * (h - new), keep, reset, new, s[:, 2 * k:]


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _unit_groups(classes: np.ndarray) -> list[tuple[int, np.ndarray]]:
    order = np.argsort(classes, kind="stable")
    borders = np.flatnonzero(np.diff(classes[order])) + 1
    return [(int(classes[rows[0]]), rows) for rows in np.split(order, borders) if len(rows)]


def log_probabilities(model: RecurrentModel, h: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Natural log probability of each target unit given the state before it."""
    w, (classes, members) = model.weight, np.divmod(target, model.class_size)
    total = _log_softmax(h @ w["class"] + w["class_bias"])[np.arange(len(h)), classes]
    for c, rows in _unit_groups(classes):
        total[rows] += _log_softmax(h[rows] @ w["unit"][c] + w["unit_bias"][c])[np.arange(len(rows)), members[rows]]
    return total


def _gradients(model: RecurrentModel, inputs: np.ndarray, targets: np.ndarray, h: np.ndarray):
    """Loss, gradients over one window (steps x lanes) and the state after it; texts start from a blank state."""
    w, k = model.weight, h.shape[1]
    before, trace, states = [], [], []
    for unit in inputs:
        h = h * (unit != model.end)[:, None]
        before.append(h)
        h, *gates = _step(w, unit, h)
        trace.append(gates)
        states.append(h)
    flat, wanted = np.concatenate(states), targets.ravel()
    classes, members = np.divmod(wanted, model.class_size)
    rows = np.arange(len(flat))
    g = {name: np.zeros_like(value) for name, value in w.items()}
    log_p = _log_softmax(flat @ w["class"] + w["class_bias"])
    loss = -log_p[rows, classes].sum()
    d = np.exp(log_p)
    d[rows, classes] -= 1
    g["class"], g["class_bias"] = flat.T @ d, d.sum(0)
    d_flat = d @ w["class"].T
    for c, own in _unit_groups(classes):
        log_p = _log_softmax(flat[own] @ w["unit"][c] + w["unit_bias"][c])
        at = np.arange(len(own))
        loss -= log_p[at, members[own]].sum()
        d = np.exp(log_p)
        d[at, members[own]] -= 1
        g["unit"][c], g["unit_bias"][c] = flat[own].T @ d, d.sum(0)
        d_flat[own] += d @ w["unit"][c].T
    d_out, d_h = d_flat.reshape(len(inputs), -1, k), np.zeros_like(h)
    d_inputs = np.empty((*inputs.shape, 3 * k), np.float32)
    for t in range(len(inputs) - 1, -1, -1):
        keep, reset, new, inner = trace[t]
        d_h = d_h + d_out[t]
        d_new = d_h * (1 - keep) * (1 - new ** 2)
        d_keep = d_h * (before[t] - new) * keep * (1 - keep)
        d_reset = d_new * inner * reset * (1 - reset)
        d_inputs[t] = np.concatenate([d_keep, d_reset, d_new], axis=1)
        d_state = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
        g["state"] += before[t].T @ d_state
        d_h = (d_h * keep + d_state @ w["state"].T) * (inputs[t] != model.end)[:, None]
    order = np.argsort(inputs.ravel(), kind="stable")
    unit = inputs.ravel()[order]
    first = np.flatnonzero(np.diff(unit, prepend=-1))
    g["input"][unit[first]] = np.add.reduceat(d_inputs.reshape(-1, 3 * k)[order], first, axis=0)
    return loss, g, h


def train(model: RecurrentModel, texts: list[np.ndarray], epochs: int = 3, rate: float = 0.004,
          fall: float = 0.9, moments: dict | None = None) -> list[float]:
    """Fit on texts given as units, each closed by the end unit; returns the mean loss per unit and epoch.

    The rate falls by the share ``fall`` on the way. Calls that share the dict
    ``moments`` go on as one training.
    """
    moments = {} if moments is None else moments
    for name, v in model.weight.items():
        moments.setdefault(name, (np.zeros_like(v), np.zeros_like(v)))
    rng, losses, n = np.random.default_rng(2), [], moments.get("steps", 0)
    total = sum(map(len, texts))
    lanes = max(1, min(LANES, total // WINDOW))
    for epoch in range(epochs):
        stream = np.concatenate([[model.end], *(texts[i] for i in rng.permutation(len(texts)))]).astype(np.int64)
        steps = (len(stream) - 1) // lanes
        inputs = stream[:-1][:steps * lanes].reshape(lanes, steps).T
        targets = stream[1:][:steps * lanes].reshape(lanes, steps).T
        h, loss = np.zeros((lanes, model.weight["state"].shape[0]), np.float32), 0.0
        for at in range(0, steps, WINDOW):
            part, g, h = _gradients(model, inputs[at:at + WINDOW], targets[at:at + WINDOW], h)
            loss, n = loss + part, n + 1
            size = inputs[at:at + WINDOW].size
            pace = rate * (1 - fall * (epoch + at / steps) / epochs)
            for name, value in model.weight.items():
                first, second = moments[name]
                slope = g[name] / size
                first += 0.1 * (slope - first)
                second += 0.001 * (slope ** 2 - second)
                value -= pace * (first / (1 - 0.9 ** n)) / (np.sqrt(second / (1 - 0.999 ** n)) + 1e-8)
        losses.append(loss / max(steps * lanes, 1))
    moments["steps"] = n
    return losses


def score_texts(model: RecurrentModel, units: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log probability of whole texts; text ``d`` is ``units[first[d]:first[d + 1]]`` and closes with the end unit.

    All texts advance together, longest first, so those still running are
    always the leading lanes. Their states carry over from window to window.
    """
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, size = first[:-1][order], size[order]
    total = np.zeros(len(order))
    h = np.zeros((len(order), model.weight["state"].shape[0]), np.float32)
    last = np.full(len(order), model.end)
    for start in range(0, int(size[0]) if len(size) else 0, 2 * WINDOW):
        states, targets, lanes = [], [], []
        for t in range(start, min(start + 2 * WINDOW, int(size[0]))):
            running = int(np.searchsorted(-size, -t, "left"))
            h = _step(model.weight, last[:running], h[:running])[0]
            last = units[begin[:running] + t]
            states.append(h)
            targets.append(last)
            lanes.append(np.arange(running))
        found = log_probabilities(model, np.concatenate(states), np.concatenate(targets))
        total += np.bincount(np.concatenate(lanes), found, minlength=len(total))
    result = np.empty(len(total))
    result[order] = total
    return result
