"""A character tagger: a bidirectional LSTM with CRF transitions, in numpy.

The network scores every tag for every character, the transitions score which
tags follow each other, and training raises the probability of the labelled
tag sequence as a whole (by forward-backward sums and back-propagation).
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

SYMBOLS = 129  # ASCII, and one symbol for everything else


def symbols(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), SYMBOLS - 1).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Sequences are arrays of (time, sequence); ``tags`` counts the tags, 0 being none."""

    def __init__(self, tags: int, width: int = 16, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.tags, self.width = tags, width

        def start(*shape: int) -> np.ndarray:
            return (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.weights = {"letters": start(SYMBOLS, width), "out": start(2 * width, tags),
                        "out_bias": np.zeros(tags, np.float32), "follow": np.zeros((tags, tags), np.float32)}
        for side in ("ahead", "back"):
            self.weights |= {f"{side}_in": start(width, 4 * width), f"{side}_state": start(width, 4 * width),
                             f"{side}_bias": np.repeat(np.float32([0, 1, 0, 0]), width)}  # cells keep their content at first

    def _lstm(self, side: str, inputs: np.ndarray) -> tuple[np.ndarray, list]:
        w, n = self.weights, self.width
        given = inputs @ w[f"{side}_in"] + w[f"{side}_bias"]
        state = cell = np.zeros((inputs.shape[1], n), np.float32)
        states, steps = np.empty((*inputs.shape[:2], n), np.float32), []
        for t in range(len(inputs)):
            total = given[t] + state @ w[f"{side}_state"]
            gates, new = _sigmoid(total[:, :3 * n]), np.tanh(total[:, 3 * n:])
            before, last = cell, state
            cell = gates[:, n:2 * n] * cell + gates[:, :n] * new
            bent = np.tanh(cell)
            state = gates[:, 2 * n:] * bent
            states[t] = state
            steps.append((gates, new, before, bent, last))
        return states, steps

    def _lstm_slopes(self, side: str, inputs: np.ndarray, steps: list, slopes: np.ndarray, total: dict) -> np.ndarray:
        w, n = self.weights, self.width
        back = np.empty((*inputs.shape[:2], 4 * n), np.float32)
        to_state = to_cell = np.zeros((inputs.shape[1], n), np.float32)
        recurrent = np.zeros_like(w[f"{side}_state"])
        for t in range(len(inputs) - 1, -1, -1):
            gates, new, before, bent, last = steps[t]
            let, keep, show = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
            to_state = to_state + slopes[t]
            to_cell = to_cell + to_state * show * (1 - bent ** 2)
            back[t] = np.concatenate([to_cell * new * let * (1 - let), to_cell * before * keep * (1 - keep),
                                      to_state * bent * show * (1 - show), to_cell * let * (1 - new ** 2)], axis=1)
            recurrent += last.T @ back[t]
            to_state, to_cell = back[t] @ w[f"{side}_state"].T, to_cell * keep
        total[f"{side}_state"] = recurrent
        total[f"{side}_in"] = np.einsum("tbi,tbj->ij", inputs, back, optimize=True)
        total[f"{side}_bias"] = back.sum(axis=(0, 1))
        return back @ w[f"{side}_in"].T

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """The score of each tag for each character: (time, sequence, tag)."""
        inputs = self.weights["letters"][codes]
        ahead, _ = self._lstm("ahead", inputs)
        back, _ = self._lstm("back", inputs[::-1])
        return np.concatenate([ahead, back[::-1]], axis=2) @ self.weights["out"] + self.weights["out_bias"]

    def best_tags(self, pieces: Iterable[np.ndarray]) -> np.ndarray:
        """The most probable tag sequences (Viterbi), as (time, sequence), from scores in pieces of any length.

        Between pieces only the best score for each last tag is carried on, and a
        byte for each tag and character is kept, so scores need not be held whole.
        """
        follow, best, choices = self.weights["follow"], None, []
        for scores in pieces:
            chosen = np.zeros(scores.shape, np.uint8)
            for t, score in enumerate(scores):
                if best is None:
                    best = score
                    continue
                ways = best[:, :, None] + follow[None]
                chosen[t] = ways.argmax(axis=1)
                best = ways.max(axis=1) + score
            best = best - best.max(axis=1, keepdims=True)
            choices.append(chosen)
        back = np.concatenate(choices)
        tags, every = np.empty(back.shape[:2], np.uint8), np.arange(back.shape[1])
        tags[-1] = best.argmax(axis=1)
        for t in range(len(back) - 1, 0, -1):
            tags[t - 1] = back[t][every, tags[t]]
        return tags

    def slopes(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-probability of the labelled sequences, and its gradient for every weight."""
        w, (length, count) = self.weights, codes.shape
        inputs = w["letters"][codes]
        ahead, ahead_steps = self._lstm("ahead", inputs)
        back, back_steps = self._lstm("back", inputs[::-1])
        both = np.concatenate([ahead, back[::-1]], axis=2)
        scores, follow = both @ w["out"] + w["out_bias"], w["follow"]

        before, after = np.empty_like(scores), np.zeros_like(scores)
        before[0] = scores[0]
        for t in range(1, length):
            before[t] = _log_sum(before[t - 1][:, :, None] + follow[None], 1) + scores[t]
        for t in range(length - 2, -1, -1):
            after[t] = _log_sum(follow[None] + (scores[t + 1] + after[t + 1])[:, None, :], 2)
        whole = _log_sum(before[-1], 1)
        steps, every = np.arange(length)[:, None], np.arange(count)[None]
        labelled = scores[steps, every, tags].sum(axis=0) + follow[tags[:-1], tags[1:]].sum(axis=0)

        of_scores = np.exp(before + after - whole[None, :, None])
        of_scores[steps, every, tags] -= 1
        pairs = np.exp(before[:-1, :, :, None] + follow + (scores[1:] + after[1:])[:, :, None, :]
                       - whole[None, :, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
        of_scores /= count
        total = {"follow": pairs / count, "out": np.einsum("tbi,tbj->ij", both, of_scores, optimize=True),
                 "out_bias": of_scores.sum(axis=(0, 1))}
        of_both, n = of_scores @ w["out"].T, self.width
        of_inputs = self._lstm_slopes("ahead", inputs, ahead_steps, of_both[:, :, :n], total)
        of_inputs = of_inputs + self._lstm_slopes("back", inputs[::-1], back_steps, of_both[::-1, :, n:], total)[::-1]
        total["letters"] = np.zeros_like(w["letters"])
        np.add.at(total["letters"], codes, of_inputs)
        return float((whole - labelled).mean()), total

    def train(self, codes: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 32, rate: float = 0.03) -> float:
        """Fit to labelled sequences by Adam; returns the last loss."""
        draw, loss = np.random.default_rng(11), 0.0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = draw.integers(0, codes.shape[1], batch)
            loss, total = self.slopes(codes[:, chosen], tags[:, chosen])
            # Single steep batches must not outweigh the others in the means.
            least = min(1.0, 5 / np.sqrt(sum(float((g ** 2).sum()) for g in total.values())))
            now = rate * (1 - step / (steps + 1))
            for name, slope in total.items():
                slope = slope * least
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                spread[name] = 0.99 * spread[name] + 0.01 * slope ** 2
                self.weights[name] = (self.weights[name] - now * mean[name] / (1 - 0.9 ** step)
                                      / (np.sqrt(spread[name] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        return loss
