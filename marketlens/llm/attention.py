"""A small causal self-attention model over subword ids, trained and run in numpy.

One attention layer with relative position biases predicts the class of the
next subword. Frequent subwords are classes of their own; the others share
classes by how they begin, and within a class their frequency decides. Texts
are read in windows that overlap: each window scores ``STEP`` subwords and sees
``CONTEXT`` more before them, so every subword is scored once, and all windows
of many texts run as one batch.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

CONTEXT, STEP = 16, 16
WIDTH = CONTEXT + STEP
SIZE = 16
#: Exponents stay below this, which no trained weights come near, so that sums of powers fit.
HIGHEST = 60
SLOTS, ALONE, SHARED = 4096, 96, 32
CAUSAL = (np.arange(WIDTH) <= np.arange(CONTEXT, WIDTH)[:, None]).astype(np.float32)
DISTANCE = np.where(CAUSAL > 0, np.arange(CONTEXT, WIDTH)[:, None] - np.arange(WIDTH), 0)


def windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions that each window reads, for texts of these sizes laid end to end, and which of them exist."""
    ends = np.cumsum(sizes)
    each = -(-sizes // STEP)
    text = np.repeat(np.arange(len(sizes)), each)
    number = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    first = (ends - sizes)[text]
    at = (first + number * STEP - CONTEXT)[:, None] + np.arange(WIDTH)
    there = (at >= first[:, None]) & (at < ends[text][:, None])
    return np.where(there, at, 0), there


@dataclass
class Attention:
    """The weights, how subwords map to input slots and output classes, and which classes open a word."""

    slot: np.ndarray
    kind: np.ndarray
    inside: np.ndarray
    opens: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, slots: np.ndarray, there: np.ndarray) -> dict[str, np.ndarray]:
        w, out = self.weights, {}
        out["x"] = x = w["embed"].take(slots, axis=0)
        out["q"], out["k"], out["v"] = x[:, CONTEXT:] @ w["q"], x @ w["k"], x @ w["v"]
        score = out["q"] @ out["k"].transpose(0, 2, 1)
        score += w["near"][DISTANCE]
        np.minimum(score, HIGHEST, out=score)
        np.exp(score, out=score)
        score *= CAUSAL
        short = np.flatnonzero(~there.all(axis=1))
        score[short] *= there[short][:, None, :]
        score /= score @ np.ones((WIDTH, 1), score.dtype) + 1e-9
        out["a"] = score
        out["h"] = x[:, CONTEXT:] @ w["own"]
        out["h"] += score @ out["v"]
        h = out["h"].reshape(-1, SIZE)
        out["logits"] = logits = np.append(h, np.ones((len(h), 1), h.dtype), axis=1) @ np.append(w["out"], w["bias"][None], axis=0)
        longest = np.sqrt((h * h).sum(axis=1).max(initial=0) * (w["out"] * w["out"]).sum(axis=0).max())
        if not longest + w["bias"].max() < HIGHEST:
            np.minimum(logits, HIGHEST, out=logits)
        return out

    def class_chances(
        self, ids: np.ndarray, before: np.ndarray, sizes: np.ndarray, batch: int = 128
    ) -> tuple[np.ndarray, np.ndarray]:
        """Natural logarithms, given what comes ``before`` it in its text: of each subword's class, and of a word's start."""
        at, there = windows(sizes)
        slots, kinds = self.slot[before], self.kind[ids]
        out, start = np.zeros(len(ids), np.float32), np.zeros(len(ids), np.float32)
        sums = np.stack([np.ones_like(self.opens), self.opens], axis=1)
        for k in range(0, len(at), batch):
            here, seen = at[k : k + batch], there[k : k + batch]
            logits = self._forward(slots[here], seen)["logits"]
            wanted = here[:, CONTEXT:].reshape(-1)
            chosen = logits[np.arange(len(wanted)), kinds[wanted]]
            np.exp(logits, out=logits)
            total, opening = np.log(logits @ sums + 1e-30).T
            real = seen[:, CONTEXT:].reshape(-1)
            out[wanted[real]] = (chosen - total)[real]
            start[wanted[real]] = (opening - total)[real]
        return out, start

    def gradients(self, slots: np.ndarray, there: np.ndarray, kinds: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy of the classes ``kinds`` of the windows' last subwords."""
        w, f = self.weights, self._forward(slots, there)
        real = there[:, CONTEXT:].reshape(-1)
        error = np.exp(f["logits"], out=f["logits"])
        share = (real / max(1, real.sum())).astype(error.dtype)
        error *= (share / (error @ np.ones(error.shape[1], error.dtype)))[:, None]
        error[np.arange(len(error)), kinds.reshape(-1)] -= share
        flat = lambda x: x.reshape(-1, SIZE)
        h = (error @ w["out"].T).reshape(f["h"].shape)
        last = f["x"][:, CONTEXT:]
        a = h @ f["v"].transpose(0, 2, 1)
        a -= (a * f["a"]) @ np.ones((WIDTH, 1), a.dtype)
        score = np.multiply(a, f["a"], out=a)
        q, k, v = score @ f["k"], score.transpose(0, 2, 1) @ f["q"], f["a"].transpose(0, 2, 1) @ h
        x = (flat(k) @ w["k"].T + flat(v) @ w["v"].T).reshape(f["x"].shape)
        x[:, CONTEXT:] += (flat(q) @ w["q"].T + flat(h) @ w["own"].T).reshape(h.shape)
        embed, order = np.zeros_like(w["embed"]), np.argsort(slots.astype(np.uint16), axis=None, kind="stable")
        used, begin = np.unique(slots.reshape(-1)[order], return_index=True)
        embed[used] = np.add.reduceat(flat(x).take(order, axis=0), begin)
        out = (f["h"].transpose(0, 2, 1) @ error.reshape(len(h), -1, error.shape[1])).sum(axis=0)
        return {
            "embed": embed, "q": flat(last).T @ flat(q), "k": flat(f["x"]).T @ flat(k), "v": flat(f["x"]).T @ flat(v),
            "own": flat(last).T @ flat(h), "near": np.bincount(DISTANCE.reshape(-1), score.sum(axis=0).reshape(-1), WIDTH),
            "out": out, "bias": error.sum(axis=0),
        }


def untrained(counts: np.ndarray, names: list[bytes]) -> Attention:
    """A model that knows only how often each subword occurs; ``names`` has each subword's bytes."""
    ranked = np.argsort(-counts, kind="stable")
    slot = np.array([zlib.crc32(x) % 64 for x in names])
    slot[ranked[: SLOTS - 64]] = np.arange(64, SLOTS)[: len(names)]
    opening = np.array([x[:1] in (b" ", b"") for x in names])
    kind = np.array([ALONE + 2 * (zlib.crc32(x.strip()[:1]) % (SHARED // 2)) for x in names]) + opening
    kind[ranked[:ALONE]] = np.arange(ALONE)[: len(names)]
    opens = np.zeros(ALONE + SHARED, np.float32)
    opens[kind[opening]] = 1
    smooth = counts + 0.1
    common = np.bincount(kind, smooth, ALONE + SHARED)
    inside = np.log(smooth / common[kind]).astype(np.float32)
    random = np.random.default_rng(7)
    shapes = {"embed": (SLOTS, SIZE), "out": (SIZE, ALONE + SHARED), **dict.fromkeys(("q", "k", "v", "own"), (SIZE, SIZE))}
    weights = {n: random.normal(0, 0.25, s).astype(np.float32) for n, s in shapes.items()}
    weights |= {"near": np.zeros(WIDTH, np.float32), "bias": np.log(common / common.sum()).astype(np.float32)}
    return Attention(slot, kind, inside, opens, weights)


def train(
    model: Attention, ids: np.ndarray, before: np.ndarray, sizes: np.ndarray, least: int,
    part: int = 0, parts: int = 1, batch: int = 256,
) -> int:
    """Improves the model by Adam over batches of windows, and returns how many windows these texts have.

    Every window is learned from; few windows are repeated until ``least``
    steps are done. The step size falls over ``parts`` calls, of which this is
    number ``part``.
    """
    weights = model.weights
    at, there = windows(sizes)
    slots, kinds = model.slot[before], model.kind[ids]
    order = np.random.default_rng(part).permutation(len(at))
    mean, square = ({n: np.zeros_like(x) for n, x in weights.items()} for _ in range(2))
    steps = max(least, -(-len(at) // batch)) if len(at) else 0
    for step in range(1, steps + 1):
        some = order[np.arange((step - 1) * batch, step * batch) % len(at)]
        found = model.gradients(slots[at[some]], there[some], kinds[at[some][:, CONTEXT:]])
        rate = 0.01 * min(1.0, 2 * (1 - (part + step / (steps + 1)) / parts))
        for n, g in found.items():
            mean[n] += 0.1 * (g - mean[n])
            square[n] += 0.01 * (g * g - square[n])
            change = np.sqrt(square[n] / (1 - 0.99**step))
            change += 1e-8
            weights[n] -= np.divide(mean[n], change, out=change) * (rate / (1 - 0.9**step))
    return len(at)
