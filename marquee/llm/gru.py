"""A small gated recurrent network over word numbers, in numpy, with a class-factored output.

Texts run through lanes: every step moves all lanes by one token, and a lane takes the next text,
with a fresh state, when one ends. The state is carried from window to window. For scores, a text
of any length is one sequence; for training, the joined texts are cut into lanes of equal length.
The output gives a class first and then, for classes of frequent words, the word within the class.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

HIDDEN = 32
WINDOW = 32
# In training, a window of all lanes makes one step.
LANES = 128
# Scores don't depend on the lanes; more of them share the cost of a step.
SCORE_LANES = 512
RATE = 0.05
# Tokens whose class chances are worked out together, so that they stay in the processor's cache.
BLOCK = 1024


def new_weights(inputs: int, class_chances: np.ndarray, word_chances: np.ndarray) -> dict:
    """Weights that predict each class and each word in it with its overall chance."""
    rng = np.random.default_rng(0)

    def small(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    return {
        "input": small(inputs, 3 * HIDDEN), "state": small(HIDDEN, 3 * HIDDEN),
        "class": small(HIDDEN, len(class_chances)) * np.float32(0.01),
        "class_bias": np.log(class_chances).astype(np.float32),
        "word": np.zeros((*word_chances.shape, HIDDEN), np.float32),
        "word_bias": np.log(word_chances).astype(np.float32),
    }


def in_lanes(sizes: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where texts of the given sizes run: for each token of the joined texts its lane and step,
    and for each step how many lanes are still running. Earlier lanes run longer."""
    load = [(0, lane) for lane in range(min(lanes, len(sizes)))]
    place = np.zeros((len(sizes), 2), np.int64)
    for text in np.argsort(-sizes, kind="stable").tolist():
        used, lane = load[0]
        place[text] = lane, used
        heapq.heapreplace(load, (used + int(sizes[text]), lane))
    totals = np.zeros(len(load), np.int64)
    for used, lane in load:
        totals[lane] = used
    order = np.argsort(-totals, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - place[:, 1], sizes)
    running = np.searchsorted(-totals[order], -np.arange(totals.max()), "left")
    return np.repeat(rank[place[:, 0]], sizes), step, running


def _turning(weights: dict) -> np.ndarray:
    """State weights of the three gates. The first two are halved, as ``_step`` wants them."""
    turning = weights["state"].reshape(HIDDEN, 3, HIDDEN).transpose(1, 0, 2).copy()
    turning[:2] *= 0.5
    return turning


def _mixed(weights: dict, given: np.ndarray) -> np.ndarray:
    """What inputs add to the three gates: (gate, *shape of given, HIDDEN), two gates halved."""
    rows = 3 * given + np.arange(3).reshape(3, *[1] * given.ndim)
    mixed = weights["input"].reshape(-1, HIDDEN).take(rows, 0)
    mixed[:2] *= 0.5
    return mixed


def _step(turning: np.ndarray, mixed: np.ndarray, old: np.ndarray, gates: np.ndarray,
          fresh: np.ndarray, state: np.ndarray) -> None:
    """One token on in all lanes (rows): fills ``gates`` (keep, reset and what the old state turned
    into), the ``fresh`` part and the new ``state``."""
    np.matmul(old, turning, out=gates)
    # Half the hyperbolic tangent of half a number, plus a half, is its logistic function.
    both = gates[:2]
    both += mixed[:2]
    np.tanh(both, out=both)
    both *= 0.5
    both += 0.5
    np.multiply(gates[1], gates[2], out=fresh)
    fresh += mixed[2]
    np.tanh(fresh, out=fresh)
    np.subtract(old, fresh, out=state)
    state *= gates[0]
    state += fresh


def _raised(logits: np.ndarray) -> np.ndarray:
    """Raise logits in place and return the sum of each row."""
    np.exp(logits, out=logits)
    return logits @ np.ones(logits.shape[1], np.float32)


def _log_chances(logits: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Log-chance of entry ``own`` of each row."""
    score = logits[np.arange(len(own)), own]
    return score - np.log(_raised(logits))


def _to_slopes(logits: np.ndarray, own: np.ndarray) -> None:
    """Turn logits into slopes of the loss, which is less the log-chance of each row's ``own``."""
    logits *= (1 / _raised(logits))[:, None]
    logits[np.arange(len(own)), own] -= 1


class _Outputs:
    """States (rows) in the order of the classes that follow them, and the weights they meet."""

    def __init__(self, weights: dict, states: np.ndarray, kind: np.ndarray,
                 word: np.ndarray) -> None:
        self.order = np.argsort(kind.astype(np.int16), kind="stable")
        self.kind, self.word = kind[self.order], word[self.order]
        # A last column of ones brings in the biases.
        self.states = np.ones((len(kind), HIDDEN + 1), np.float32)
        self.states[:, :HIDDEN] = states.take(self.order, 0)
        self.classes = np.vstack([weights["class"], weights["class_bias"]])
        self.words = np.concatenate([weights["word"], weights["word_bias"][:, :, None]], 2)
        # States lie between -1 and 1, so only large weights take logits out of the range of exp.
        self.large = max(np.abs(self.classes).sum(0).max(), np.abs(self.words).sum(2).max()) > 80
        # Tokens of classes of frequent words come first, class by class.
        cuts = np.searchsorted(self.kind, np.arange(len(self.words) + 1)).tolist()
        self.spans = [(c, slice(a, b)) for c, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))
                      if a < b]
        self.frequent = cuts[-1]

    def in_range(self, logits: np.ndarray) -> np.ndarray:
        return logits - logits.max(1, keepdims=True) if self.large and logits.size else logits

    def blocks(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Class logits, block by block."""
        for a in range(0, len(self.kind), BLOCK):
            part = slice(a, a + BLOCK)
            yield part, self.in_range(self.states[part] @ self.classes)

    def word_logits(self) -> np.ndarray:
        """Logits of the words of its class, for each token of a class of frequent words."""
        logits = np.empty((self.frequent, self.words.shape[1]), np.float32)
        for c, part in self.spans:
            np.matmul(self.states[part], self.words[c].T, out=logits[part])
        return self.in_range(logits)

    def log_chances(self) -> np.ndarray:
        """Log-chance of each token's class and word."""
        score = np.empty(len(self.kind), np.float32)
        for part, logits in self.blocks():
            score[part] = _log_chances(logits, self.kind[part])
        score[:self.frequent] += _log_chances(self.word_logits(), self.word[:self.frequent])
        found = np.empty_like(score)
        found[self.order] = score
        return found

    def slopes(self) -> tuple[np.ndarray, dict]:
        """Slopes of the loss by states and by weights."""
        back, classes, words = map(np.zeros_like, (self.states, self.classes, self.words))
        for part, logits in self.blocks():
            _to_slopes(logits, self.kind[part])
            classes += self.states[part].T @ logits
            np.matmul(logits, self.classes.T, out=back[part])
        logits = self.word_logits()
        _to_slopes(logits, self.word[:self.frequent])
        for c, part in self.spans:
            np.matmul(logits[part].T, self.states[part], out=words[c])
            back[part] += logits[part] @ self.words[c]
        found = np.empty((len(back), HIDDEN), np.float32)
        found[self.order] = back[:, :HIDDEN]
        return found, {"class": classes[:-1], "class_bias": classes[-1],
                       "word": words[:, :, :-1], "word_bias": words[:, :, -1]}


def _inputs(tokens: np.ndarray, sizes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """What the network is given before each token, and where texts start."""
    first = np.cumsum(sizes) - sizes
    before = np.append(end, tokens[:-1])
    before[first] = end
    return before, first


def _starts(step: np.ndarray, lane: np.ndarray, steps: int) -> list[np.ndarray]:
    """Lanes in which a text starts, for each step."""
    order = np.argsort(step, kind="stable")
    return np.split(lane[order], np.searchsorted(step[order], np.arange(1, steps)))


def text_scores(weights: dict, tokens: np.ndarray, sizes: np.ndarray, kind: np.ndarray,
                word: np.ndarray, end: int) -> np.ndarray:
    """Natural log-chance of every token of the joined texts, each given all before it."""
    lane, step, running = in_lanes(sizes, SCORE_LANES)
    shape = (len(running), int(running[0]))
    before, first = _inputs(tokens, sizes, end)
    given, source = np.full(shape, end, np.int32), np.full(shape, -1, np.int32)
    given[step, lane], source[step, lane] = before, np.arange(len(tokens))
    starts = _starts(step[first], lane[first], len(running))
    scores = np.zeros(len(tokens))
    turning = _turning(weights)
    old = np.zeros((shape[1], HIDDEN), np.float32)
    gates, fresh = np.empty((3, *old.shape), np.float32), np.empty_like(old)
    for start in range(0, len(given), WINDOW):
        lanes = int(running[start])
        mixed = _mixed(weights, given[start:start + WINDOW, :lanes])
        states = np.zeros(mixed.shape[1:], np.float32)
        for t, state in enumerate(states):
            n = running[start + t]
            old[starts[start + t]] = 0
            _step(turning, mixed[:, t, :n], old[:n], gates[:, :n], fresh[:n], state[:n])
            old[:n] = state[:n]
        at = source[start:start + WINDOW, :lanes].ravel()
        real = np.flatnonzero(at >= 0)
        at = at[real]
        scores[at] = _Outputs(
            weights, states.reshape(-1, HIDDEN)[real], kind[at], word[at]).log_chances()
    return scores


def train(weights: dict, tokens: np.ndarray, sizes: np.ndarray, kind: np.ndarray,
          word: np.ndarray, end: int, memory: dict) -> None:
    """One pass over the joined texts; errors run back to the start of each window.

    Steps follow the sums of squared slopes, which ``memory`` keeps between calls.
    """
    # Few tokens get fewer lanes, so that they still make several steps.
    lanes = min(LANES, 1 + len(tokens) // WINDOW ** 2)
    steps = -(-len(tokens) // lanes)
    source = np.arange(lanes * steps).reshape(lanes, steps).T
    given = np.full(lanes * steps, end)
    given[:len(tokens)], first = _inputs(tokens, sizes, end)
    given = given[source]
    starts = _starts(first % steps, first // steps, steps)
    state = np.zeros((lanes, HIDDEN), np.float32)
    for start in range(0, steps, WINDOW):
        inputs = given[start:start + WINDOW]
        mixed, turning = _mixed(weights, inputs), _turning(weights)
        gates = np.empty_like(mixed)
        old, fresh, states = np.empty((3, *mixed.shape[1:]), np.float32)
        for t in range(len(inputs)):
            old[t] = state
            old[t, starts[start + t]] = 0
            state = states[t]
            _step(turning, mixed[:, t], old[t], gates[:, t], fresh[t], state)
        at = source[start:start + WINDOW].ravel()
        real = slice(None) if at.max() < len(tokens) else np.flatnonzero(at < len(tokens))
        at = at[real]
        back = np.zeros_like(states)
        back.reshape(-1, HIDDEN)[real], grads = _Outputs(
            weights, states.reshape(-1, HIDDEN)[real], kind[at], word[at]).slopes()
        # How a slope of the new state reaches the fresh part, both gates and the turned state.
        keep, reset, turned = gates
        slopes = np.empty((4, *states.shape), np.float32)
        left = 1 - keep
        np.multiply(left, 1 - fresh * fresh, out=slopes[0])
        left *= keep
        np.multiply(left, old - fresh, out=slopes[1])
        np.multiply(slopes[0], reset, out=slopes[3])
        np.multiply(slopes[3] * turned, 1 - reset, out=slopes[2])
        turning = np.ascontiguousarray(
            weights["state"].reshape(HIDDEN, 3, HIDDEN).transpose(1, 2, 0))
        carried = np.zeros_like(state)
        for t in range(len(inputs) - 1, -1, -1):
            carried += back[t]
            slopes[:, t] *= carried
            carried *= keep[t]
            for part in slopes[1:, t] @ turning:
                carried += part
            carried[starts[start + t]] = 0
        slopes = slopes.reshape(4, -1, HIDDEN)
        grads["state"] = np.concatenate(old.reshape(-1, HIDDEN).T @ slopes[1:], 1)
        share = np.float32(1 / len(at))
        for name, grad in grads.items():
            grad *= share
            memory[name] = memory.get(name, np.float32(1e-6)) + grad * grad
            weights[name] -= RATE * grad / np.sqrt(memory[name])
        inputs = inputs.ravel()
        order = np.argsort(inputs.astype(np.int16), kind="stable")
        seen = inputs[order]
        first = np.flatnonzero(np.append(True, seen[1:] != seen[:-1]))
        seen = seen[first]
        # Seen as complex numbers, two columns are added at once.
        grad = np.concatenate([
            np.add.reduceat(slopes[n].take(order, 0).view(np.complex64), first, axis=0)
            for n in (1, 2, 0)], 1).view(np.float32) * share
        if "input" not in memory:
            memory["input"] = np.full_like(weights["input"], 1e-6)
        squares = memory["input"][seen] + grad * grad
        memory["input"][seen] = squares
        weights["input"][seen] -= RATE * grad / np.sqrt(squares)
