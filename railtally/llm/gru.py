"""The arithmetic of a small gated recurrent language model, as a task runs it.

Symbols are numbered by frequency, and each block of them is a class. The output is factored into
the class and the symbol within it (Goodman, 2001), which costs twice the root of the vocabulary.
Many documents are read side by side, in *lanes*. Each ends with ``END``, which clears the state.
"""

from collections.abc import Iterator
from heapq import heapreplace
from itertools import cycle
from math import ceil

import numpy as np

EOS_ID = 0
WINDOW_STEPS = 16

Weights = dict[str, np.ndarray]

_MAX_TRAINING_BATCH_SIZE = 512
_MIN_UPDATES = 64
_SCORING_BATCH_SIZE = 1024
_SYMBOLS_PER_BATCH = 8192
# Up to here, exponentials and their sums are well inside the range of 32-bit numbers.
_MAX_SAFE_LOGIT = 60


def initial_weights(counts: np.ndarray, hidden: int, seed: int) -> Weights:
    """A model that starts out predicting the ``counts`` of symbols, given as a row per class."""
    random = np.random.default_rng(seed)
    smoothed = counts + 0.01
    weights = {
        "embedding": random.normal(0, 0.3, (counts.size, hidden)),
        "input": random.normal(0, hidden**-0.5, (3, hidden, hidden)),
        "recurrent": random.normal(0, hidden**-0.5, (3, hidden, hidden)),
        # The update gates start with short to long memories.
        "gate_bias": np.outer([0, 1, 0], np.linspace(-1, 3, hidden))[:, None],
        "class": random.normal(0, 0.01, (len(counts), hidden)),
        "class_bias": np.log(smoothed.sum(axis=1, keepdims=True)),
        "member": random.normal(0, 0.01, (*counts.shape, hidden)),
        "member_bias": np.log(smoothed)[:, :, None],
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def log_likelihoods(
    weights: Weights, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """The natural log probability of each document, with the state carried from start to end."""
    sizes = np.diff(offsets)
    places, lanes, steps = _pack_sequences(sizes)
    stream = np.full(lanes * steps, EOS_ID, symbols.dtype)
    for place, start, size in zip(places, offsets, sizes):
        stream[place : place + size] = symbols[start : start + size]
    state, forward, scores = _zero_state(weights, lanes), _forward_weights(weights), []
    for inputs, targets in _iter_windows(
        stream.reshape(lanes, steps), ceil(_SYMBOLS_PER_BATCH / lanes)
    ):
        states = _compute_hidden_states(*forward, inputs, state)
        scores.append(_predict(weights, states, targets)[0])
        state = states[-1]
    scores = np.concatenate(scores).T.ravel()
    return np.array(
        [scores[at : at + size].sum(dtype=float) for at, size in zip(places, sizes)]
    )


def train(weights: Weights, symbols: np.ndarray, learning_rate: float) -> None:
    """Improve ``weights`` in place by one pass of Adam. Gradients stop at each window's start."""
    lanes = min(
        _MAX_TRAINING_BATCH_SIZE, ceil(len(symbols) / (WINDOW_STEPS * _MIN_UPDATES))
    )
    stream = np.resize(symbols, (lanes, ceil(len(symbols) / lanes)))
    state = _zero_state(weights, lanes)
    means = dict.fromkeys(weights, 0.0)
    squares = dict.fromkeys(weights, 0.0)
    for update, (inputs, targets) in enumerate(_iter_windows(stream, WINDOW_STEPS), 1):
        _, slopes, state = window_gradients(weights, inputs, targets, state)
        step = learning_rate * (1 - 0.99**update) ** 0.5 / (1 - 0.9**update)
        for name, slope in slopes.items():
            slope /= targets.size
            means[name] = 0.9 * means[name] + 0.1 * slope
            squares[name] = 0.99 * squares[name] + 0.01 * slope * slope
            weights[name] -= step * means[name] / (np.sqrt(squares[name]) + 1e-5)


def window_gradients(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[float, Weights, np.ndarray]:
    """The loss of a window of steps by lanes, its gradients, and the state after it."""
    # The allocator keeps one large block for the next window, but hands many small ones back.
    trace = np.empty((len(inputs), 5, *state.shape), state.dtype)
    states = _compute_hidden_states(*_forward_weights(weights), inputs, state, trace)
    slopes = {}
    scores, d_states = _predict(weights, states, targets, slopes)

    backwards = weights["recurrent"].mT.copy()
    d_state = np.zeros_like(state)
    slopes["recurrent"] = np.zeros_like(backwards)
    for step in reversed(range(len(inputs))):
        # Each of the first three is replaced by its gradient, so that a step stays in the cache.
        reset, keep, memory, fresh, before = trace[step]
        d_state += d_states[step]
        d_kept = d_state * keep
        d_new = d_state - d_kept
        d_fresh = d_new * (1 - fresh * fresh)
        d_memory = d_fresh * reset
        np.multiply(d_memory * memory, 1 - reset, out=reset)
        keep *= d_new * (before - fresh)
        memory[:] = d_memory
        slopes["recurrent"] += before.T @ trace[step, :3]
        d_state = sum(trace[step, :3] @ backwards, d_kept)
        d_state[inputs[step] == EOS_ID] = 0
        memory[:] = d_fresh

    read, d_drives = _sum_by_symbol(inputs, trace)
    slopes["input"] = weights["embedding"][read].T @ d_drives
    slopes["gate_bias"] = np.ones((1, len(read)), state.dtype) @ d_drives
    slopes["embedding"] = np.zeros_like(weights["embedding"])
    slopes["embedding"][read] = (d_drives @ weights["input"].mT).sum(axis=0)
    return -scores.sum(), slopes, states[-1]


def _sum_by_symbol(
    inputs: np.ndarray, trace: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct symbols read, and the gradient of what each adds to the three gates."""
    _, parts, lanes, hidden = trace.shape
    order = np.argsort(inputs.ravel().astype(np.uint16), kind="stable")
    rows = order + order // lanes * (parts - 1) * lanes + lanes * np.arange(3)[:, None]
    times = np.bincount(inputs.ravel())
    read = np.flatnonzero(times)
    ordered = trace.reshape(-1, hidden).take(rows, axis=0)
    return read, np.add.reduceat(ordered, (np.cumsum(times) - times)[read], axis=1)


def _compute_hidden_states(
    drives: np.ndarray,
    recurrent: np.ndarray,
    inputs: np.ndarray,
    state: np.ndarray,
    trace: np.ndarray | None = None,
) -> np.ndarray:
    """The state after each step. ``trace`` is filled with what the backward pass needs."""
    states = np.empty((len(inputs), *state.shape), state.dtype)
    if trace is None:
        trace = np.empty((1, 5, *state.shape), state.dtype)
    slots = cycle([(slot[:3], slot[:2], *slot) for slot in trace])
    with np.errstate(over="ignore"):
        for read, begins, after, slot in zip(inputs, inputs == EOS_ID, states, slots):
            mixed, gates, reset, keep, memory, fresh, before = slot
            before[:] = state
            before[begins] = 0
            drive = drives.take(read, axis=1)
            np.matmul(before, recurrent, out=mixed)
            gates += drive[:2]
            np.exp(gates, out=gates)
            gates += 1
            np.reciprocal(gates, out=gates)
            np.multiply(reset, memory, out=fresh)
            fresh += drive[2]
            np.tanh(fresh, out=fresh)
            state = np.subtract(before, fresh, out=after)
            state *= keep
            state += fresh
    return states


def _predict(
    weights: Weights,
    states: np.ndarray,
    targets: np.ndarray,
    slopes: Weights | None = None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """The log probability of each target. With ``slopes``, also the gradient of the states."""
    symbols, (n_classes, class_size, hidden) = targets.ravel(), weights["member"].shape
    order = np.argsort(symbols.astype(np.uint16) // class_size, kind="stable")
    symbols = symbols[order]
    classes = symbols // class_size
    members = symbols - classes * class_size
    edges = np.searchsorted(classes, np.arange(n_classes + 1)).tolist()
    by_class = dict(enumerate(map(slice, edges, edges[1:])))
    # A last unit that is always 1 lets one product add the biases too.
    seen = np.ones((targets.size, hidden + 1), states.dtype)
    seen[:, :-1] = states.reshape(-1, hidden).take(order, axis=0)

    of_class, d_of_class = _block_softmax(
        weights, "class", {...: slice(None)}, seen, classes, slopes
    )
    in_class, d_in_class = _block_softmax(
        weights, "member", by_class, seen, members, slopes
    )
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    scores = (of_class + in_class)[back].reshape(targets.shape)
    if slopes is None:
        return scores, None
    return scores, (d_of_class + d_in_class).take(back, axis=0).reshape(states.shape)


def _block_softmax(
    weights: Weights,
    layer: str,
    blocks: dict,
    seen: np.ndarray,
    chosen: np.ndarray,
    slopes: Weights | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """One softmax of :func:`_predict`. ``blocks`` has the rows that each part of a layer serves."""
    plain = weights[layer]
    bias = weights[f"{layer}_bias"]
    whole = np.concatenate(
        [plain, bias - bias.max(axis=-2, keepdims=True)], axis=-1
    ).mT.copy()
    options = whole.shape[-1]
    logits = np.empty((len(seen), options), seen.dtype)
    for part, rows in blocks.items():
        np.matmul(seen[rows], whole[part], out=logits[rows])
    # States lie between -1 and 1, so the weights alone tell whether a logit can overflow.
    if np.abs(plain).sum(axis=-1).max() > _MAX_SAFE_LOGIT:
        logits -= logits.max(axis=1, keepdims=True)
    picked = np.arange(0, logits.size, options) + chosen
    scores = logits.take(picked)
    odds = np.exp(logits, out=logits)
    total = odds @ np.ones(options, odds.dtype)
    scores -= np.log(total)
    if slopes is None:
        return scores, None

    odds *= (1 / total)[:, None]
    odds.ravel()[picked] -= 1
    d_whole = np.zeros_like(whole)
    d_seen = np.empty((len(seen), plain.shape[-1]), seen.dtype)
    for part, rows in blocks.items():
        np.matmul(seen[rows].T, odds[rows], out=d_whole[part])
        np.matmul(odds[rows], plain[part], out=d_seen[rows])
    slopes[layer], slopes[f"{layer}_bias"] = np.split(d_whole.mT, [-1], axis=-1)
    return scores, d_seen


def _forward_weights(weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """What each symbol and the state add to the reset gate, the update gate and the fresh state.

    Those of the gates are negated already, as the logistic function needs them.
    """
    signs = np.array([-1, -1, 1], np.float32)[:, None, None]
    drives = (
        weights["embedding"] @ (signs * weights["input"]) + signs * weights["gate_bias"]
    )
    return drives, signs * weights["recurrent"]


def _zero_state(weights: Weights, lanes: int) -> np.ndarray:
    return np.zeros((lanes, weights["embedding"].shape[1]), weights["embedding"].dtype)


def _iter_windows(
    lanes: np.ndarray, steps: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The symbols read and the symbols to predict, as steps by lanes."""
    stream = np.pad(lanes, [(0, 0), (1, 0)], constant_values=EOS_ID)
    for start in range(0, lanes.shape[1], steps):
        window = np.ascontiguousarray(stream[:, start : start + steps + 1].T, np.intp)
        yield window[:-1], window[1:]


def _pack_sequences(sizes: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Lay whole documents into lanes of equal length: their places, the lanes and that length."""
    lanes = min(_SCORING_BATCH_SIZE, ceil(sizes.sum() / sizes.max()))
    filled = [(0, lane) for lane in range(lanes)]
    laid = np.empty((len(sizes), 2), np.int64)
    # The longest go first, each into the emptiest lane, which leaves next to no padding.
    for document in np.argsort(-sizes):
        used, lane = laid[document] = filled[0]
        heapreplace(filled, (used + int(sizes[document]), lane))
    steps = max(filled)[0]
    return laid[:, 1] * steps + laid[:, 0], lanes, steps
