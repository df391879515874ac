"""A small character tagger: a bidirectional LSTM under a conditional random field, in numpy."""

from __future__ import annotations

import numpy as np

#: Signs that keep an identity of their own; letters, digits and the rest are told apart by class only.
_SIGNS = " \n@.-+()_%:=/#\"',"
SYMBOLS = len(_SIGNS) + 5
_ASCII = np.array(
    [
        _SIGNS.index(c) if c in _SIGNS else len(_SIGNS) + (0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3)
        for c in map(chr, range(128))
    ],
    np.int64,
)

Parameters = dict[str, np.ndarray]


def symbols(text: str) -> np.ndarray:
    """The class of each character; all beyond ASCII share one."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(codes < 128, _ASCII[np.minimum(codes, 127)], SYMBOLS - 1)


def initial(tags: int, hidden: int, seed: int = 0) -> Parameters:
    rng = np.random.default_rng(seed)
    shapes = {"out": (2 * hidden, tags), "bias": (tags,), "move": (tags, tags)}
    for way in "fb":
        shapes |= {f"in_{way}": (SYMBOLS, 4 * hidden), f"again_{way}": (hidden, 4 * hidden)}
    return {name: rng.normal(0, 0.2, shape).astype(np.float32) for name, shape in shapes.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(x: np.ndarray, enter: np.ndarray, again: np.ndarray) -> tuple[np.ndarray, list]:
    """States for each step of ``x`` (steps, rows), and what going back through them needs."""
    steps, rows = x.shape
    size = again.shape[0]
    h = c = np.zeros((rows, size), np.float32)
    states, trail = np.empty((steps, rows, size), np.float32), []
    for t in range(steps):
        z = enter[x[t]] + h @ again
        gates, new = _sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
        keep, take, give = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
        before, last = c, h
        c = keep * c + take * new
        bent = np.tanh(c)
        h = give * bent
        states[t] = h
        trail.append((keep, take, give, new, before, last, bent))
    return states, trail


def _lstm_slopes(x, again, trail, slopes) -> tuple[np.ndarray, np.ndarray]:
    size = again.shape[0]
    again_slope, entered = np.zeros_like(again), np.empty((*x.shape, 4 * size), np.float32)
    dh = dc = np.zeros(slopes.shape[1:], np.float32)
    for t in range(len(x) - 1, -1, -1):
        keep, take, give, new, before, last, bent = trail[t]
        dh = dh + slopes[t]
        dc = dc + dh * give * (1 - bent**2)
        dz = np.concatenate(
            [
                dc * before * keep * (1 - keep), dc * new * take * (1 - take), dh * bent * give * (1 - give),
                dc * take * (1 - new**2),
            ],
            axis=1,
        )
        entered[t] = dz
        again_slope += last.T @ dz
        dh, dc = dz @ again.T, dc * keep
    present = np.eye(SYMBOLS, dtype=np.float32)[x.ravel()]
    return present.T @ entered.reshape(-1, 4 * size), again_slope


def _scores(p: Parameters, x: np.ndarray) -> tuple[np.ndarray, tuple]:
    forward, trail_f = _lstm(x, p["in_f"], p["again_f"])
    backward, trail_b = _lstm(x[::-1], p["in_b"], p["again_b"])
    both = np.concatenate([forward, backward[::-1]], axis=2)
    return both @ p["out"] + p["bias"], (both, trail_f, trail_b)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def slopes(p: Parameters, x: np.ndarray, tags: np.ndarray) -> tuple[float, Parameters]:
    """The loss of the tag paths (steps, rows) for each character, and its slope by each parameter."""
    scores, (both, trail_f, trail_b) = _scores(p, x)
    steps, rows, count = scores.shape
    move, at = p["move"], np.arange(rows)
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + move, 1)
    for t in range(steps - 2, -1, -1):
        behind[t] = _log_sum(move + (scores[t + 1] + behind[t + 1])[:, None], 2)
    total = _log_sum(ahead[-1], 1)
    likely = np.exp(ahead + behind - total[:, None])
    pairs = np.exp(ahead[:-1, :, :, None] + move + (scores[1:] + behind[1:])[:, :, None] - total[:, None, None])
    taken = np.bincount((tags[:-1] * count + tags[1:]).ravel(), minlength=count * count).reshape(count, count)
    move_slope = pairs.sum(axis=(0, 1)) - taken
    picked = np.take_along_axis(scores, tags[..., None], 2).sum() + move[tags[:-1], tags[1:]].sum()
    for t in range(steps):
        likely[t, at, tags[t]] -= 1
    size = steps * rows
    back = likely @ p["out"].T
    half = both.shape[2] // 2
    out = {"out": np.einsum("tbh,tbk->hk", both, likely), "bias": likely.sum(axis=(0, 1)), "move": move_slope}
    out["in_f"], out["again_f"] = _lstm_slopes(x, p["again_f"], trail_f, back[..., :half])
    out["in_b"], out["again_b"] = _lstm_slopes(x[::-1], p["again_b"], trail_b, back[::-1, :, half:])
    return float(total.sum() - picked) / size, {name: slope / size for name, slope in out.items()}


def trained(x: np.ndarray, tags: np.ndarray, kinds: int, hidden: int, steps: int, rows: int = 32) -> Parameters:
    """Parameters fitted by Adam on windows ``x`` and their ``tags``, both (windows, characters)."""
    p, rng = initial(kinds, hidden), np.random.default_rng(1)
    mean, square = ({name: np.zeros_like(value) for name, value in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(x), rows)
        _, slope = slopes(p, x[chosen].T, tags[chosen].T)
        pace = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for name, value in p.items():
            mean[name] = 0.9 * mean[name] + 0.1 * slope[name]
            square[name] = 0.99 * square[name] + 0.01 * slope[name] ** 2
            value -= pace * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
    return p


def best_tags(p: Parameters, x: np.ndarray) -> np.ndarray:
    """The likeliest tag path of each window, (windows, characters)."""
    scores, _ = _scores(p, x.T)
    steps, rows, _ = scores.shape
    best, origin = scores[0], np.empty(scores.shape, np.int64)
    for t in range(1, steps):
        paths = best[:, :, None] + p["move"]
        origin[t], best = paths.argmax(axis=1), paths.max(axis=1) + scores[t]
    tags = np.empty((steps, rows), np.int64)
    tags[-1] = best.argmax(axis=1)
    for t in range(steps - 1, 0, -1):
        tags[t - 1] = origin[t, np.arange(rows), tags[t]]
    return tags.T
