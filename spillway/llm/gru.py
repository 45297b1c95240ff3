"""A small gated recurrent language model in numpy, with a class-factored output.

The probability of a token is that of its class times its own within the class.
Frequent tokens have classes of ``MEMBERS`` and a softmax in each; every other
token belongs to a tail class, whose members' shares are not learned here.
Tokens are numbers: frequent ones first, then one number per tail class.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import islice

import numpy as np

HIDDEN, MEMBERS, HEAD, TAIL = 16, 32, 512, 32
CLASSES = HEAD // MEMBERS + TAIL
SHAPES = {"inputs": (HEAD + TAIL, 3 * HIDDEN), "carry": (HIDDEN, 3 * HIDDEN), "classes": (HIDDEN, CLASSES), "class_bias": (CLASSES,), "members": (HEAD // MEMBERS, HIDDEN, MEMBERS), "member_bias": (HEAD // MEMBERS, MEMBERS)}
SIZE = sum(int(np.prod(s)) for s in SHAPES.values())


def weights(vector: np.ndarray) -> dict[str, np.ndarray]:
    """Views of the model's matrices in one flat vector."""
    out, at = {}, 0
    for name, shape in SHAPES.items():
        n = int(np.prod(shape))
        out[name] = vector[at : at + n].reshape(shape)
        at += n
    return out


def _keep_memory() -> None:
    """Free one large array, from which on the C library reuses the memory of smaller ones instead of returning it each time."""
    np.empty(24 << 20, np.uint8)


def initial(counts: np.ndarray) -> np.ndarray:
    """A model that starts from the shares of tokens in ``counts`` and small random matrices."""
    vector = np.random.default_rng(3).normal(0, 0.1, SIZE).astype(np.float32)
    w, counts = weights(vector), counts + 0.1
    head = counts[:HEAD].reshape(-1, MEMBERS)
    w["class_bias"][:] = np.log(np.concatenate([head.sum(axis=1), counts[HEAD:]]) / counts.sum())
    w["member_bias"][:] = np.log(head / head.sum(axis=1, keepdims=True))
    return vector


def class_of(tokens: np.ndarray) -> np.ndarray:
    return np.where(tokens < HEAD, tokens // MEMBERS, tokens - HEAD + HEAD // MEMBERS)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    out = np.exp(-x)
    out += 1
    return np.reciprocal(out, out=out)


def step(w: dict, before: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
    """The state after the tokens ``before``, and what learning needs of the way there."""
    given, carried = w["inputs"][before], state @ w["carry"]
    gates = _sigmoid(given[:, : 2 * HIDDEN] + carried[:, : 2 * HIDDEN])
    keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    new = np.tanh(given[:, 2 * HIDDEN :] + reset * carried[:, 2 * HIDDEN :])
    return new + keep * (state - new), (before, state, keep, reset, new, carried[:, 2 * HIDDEN :])


def _softmax(x: np.ndarray, chosen: np.ndarray, slopes: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each row's chosen column and, with ``slopes``, the loss's slopes by ``x`` (which changes)."""
    rows, ones = np.arange(len(x)), np.ones(x.shape[1], x.dtype)
    # One shift for all rows is enough while no row's sum can vanish beside it.
    highest = x.max(initial=-np.inf)
    x -= highest if highest - x.min(initial=np.inf) < 60 else x.max(axis=1, keepdims=True)
    own = x[rows, chosen]
    np.exp(x, out=x)
    total = x @ ones
    if slopes:
        x *= (1 / total)[:, None]
        x[rows, chosen] -= 1
    return own - np.log(total), x if slopes else None


def log_probability(w: dict, states: np.ndarray, tokens: np.ndarray, slopes: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log-probability of each token after its state: of the class alone for tail tokens.

    With ``slopes``, adds the loss's slopes to them and returns those of the states too.
    """
    group, learning = class_of(tokens), slopes is not None
    order = np.argsort(group.astype(np.int16), kind="stable")
    states, group, member = states[order], group[order], tokens[order] % MEMBERS
    shares, error = _softmax(states @ w["classes"] + w["class_bias"], group, learning)
    if learning:
        slopes["classes"] += states.T @ error
        slopes["class_bias"] += np.ones(len(error), error.dtype) @ error
        nudges = error @ w["classes"].T
    cuts = np.searchsorted(group, np.arange(HEAD // MEMBERS + 1)).tolist()
    for c, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        if a == b:
            continue
        own, error = _softmax(states[a:b] @ w["members"][c] + w["member_bias"][c], member[a:b], learning)
        shares[a:b] += own
        if learning:
            slopes["members"][c] += states[a:b].T @ error
            slopes["member_bias"][c] += np.ones(b - a, error.dtype) @ error
            nudges[a:b] += error @ w["members"][c].T
    out, back = np.empty_like(shares), None
    out[order] = shares
    if learning:
        back = np.empty_like(nudges)
        back[order] = nudges
    return out, back


def learn_window(w: dict, slopes: dict, before: np.ndarray, tokens: np.ndarray, real: np.ndarray, state: np.ndarray) -> np.ndarray:
    """Add a window's slopes by backpropagation that stops at its start; returns the state at its end.

    ``before`` and ``tokens`` hold a row per step and a column per text;
    ``real`` marks steps that lie inside a text.
    """
    trail, states = [], []
    for now in before:
        state, seen = step(w, now, state)
        trail.append(seen)
        states.append(state)
    reached = np.concatenate(states)
    back = np.zeros_like(reached)
    inside = np.flatnonzero(real.ravel())
    back[inside] = log_probability(w, reached[inside], tokens.ravel()[inside], slopes)[1]
    back = back.reshape(len(before), -1, HIDDEN)
    old, keep, reset, new, carried = (np.stack(part) for part in list(zip(*trail))[1:])
    # What a nudge to the state does to the inputs of keep, reset and new, the last as carried over.
    effect, d_new = np.empty((3, *old.shape), np.float32), 1 - keep
    np.multiply(old - new, keep, out=effect[0])
    effect[0] *= d_new
    d_new *= 1 - new * new
    np.multiply(d_new, reset, out=effect[2])
    np.multiply(effect[2], carried, out=effect[1])
    effect[1] *= 1 - reset
    later, carry = np.zeros_like(state), np.ascontiguousarray(w["carry"].reshape(HIDDEN, 3, HIDDEN).transpose(1, 2, 0))
    for t in range(len(before) - 1, -1, -1):
        nudge = back[t]
        nudge += later
        given = effect[:, t]
        given *= nudge
        later = nudge * keep[t]
        for own, weight in zip(given, carry):
            later += own @ weight
    slopes["carry"] += np.hstack([old.reshape(-1, HIDDEN).T @ own.reshape(-1, HIDDEN) for own in effect])
    np.multiply(back, d_new, out=effect[2])
    order = np.argsort(before.ravel().astype(np.int16), kind="stable")
    read, first = np.unique(before.ravel()[order], return_index=True)
    slopes["inputs"][read] += np.hstack([np.add.reduceat(own.reshape(-1, HIDDEN)[order], first) for own in effect])
    return state


def learn(vector: np.ndarray, texts: Iterable[np.ndarray], start: int, window: int = 32, together: int = 256, rate: float = 0.01) -> tuple[np.ndarray, int]:
    """The model after one pass over every token of ``texts``, and their number.

    Truncated backpropagation with Adam: texts run side by side, window after
    window, each from the token ``start`` to its end with its state carried
    over. A text that ends makes room for the next, so only those that run are
    held. Windows with fewer tokens than earlier ones move the weights less.
    """
    _keep_memory()
    vector = vector.astype(np.float32)
    w, mean, square, n, learned = weights(vector), np.zeros_like(vector), np.zeros_like(vector), 0, 0
    waiting, running, state, most = iter(texts), [], np.zeros((0, HIDDEN), np.float32), 1
    while True:
        stay = [i for i, (text, at) in enumerate(running) if at < len(text) - 1]
        new = [(np.append(start, text), 0) for text in islice(waiting, together - len(stay))]
        running, state = [running[i] for i in stay] + new, np.concatenate([state[stay], np.zeros((len(new), HIDDEN), np.float32)])
        if not running:
            return vector, learned
        tokens, sizes = np.full((len(running), window + 1), start), np.empty(len(running), int)
        for i, (text, at) in enumerate(running):
            part = text[at : at + window + 1]
            tokens[i, : len(part)], sizes[i] = part, len(part) - 1
        running = [(text, at + window) for text, at in running]
        tokens, slope, read = np.ascontiguousarray(tokens.T), np.zeros_like(vector), int(sizes.sum())
        state = learn_window(w, weights(slope), tokens[:-1], tokens[1:], np.arange(window)[:, None] < sizes, state)
        slope /= max(1, read)
        n, learned, most = n + 1, learned + read, max(most, read)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        vector -= rate * (read / most) * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-6)


def score(vector: np.ndarray, tokens: np.ndarray, first: np.ndarray, start: int, window: int = 32) -> np.ndarray:
    """Natural log-probability of each text under the model, tail tokens by their class alone.

    ``first`` has each text's first token. Texts run side by side, longest
    first, and keep their state from window to window until they end.
    """
    _keep_memory()
    w, sizes = weights(vector), np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = first[:-1][order], sizes[order]
    total, state = np.zeros(len(order)), np.zeros((len(order), HIDDEN), np.float32)
    before = np.full(len(order), start)
    for t in range(0, int(sizes.max(initial=0)), window):
        states, seen, running = [], [], []
        for k in range(t, min(t + window, int(sizes[0]))):
            n = int(np.searchsorted(-sizes, -k, "left"))
            state, _ = step(w, before[:n], state[:n])
            before = tokens[starts[:n] + k]
            states.append(state)
            seen.append(before)
            running.append(n)
        shares = log_probability(w, np.concatenate(states), np.concatenate(seen))[0]
        for n, own in zip(running, np.split(shares, np.cumsum(running)[:-1])):
            total[:n] += own
    out = np.empty(len(order))
    out[order] = total
    return out
