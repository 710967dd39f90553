"""Toxicity: a bidirectional gated recurrent network with attention, in NumPy.

Each word enters with what labelled texts say about the word itself and about its
character five-grams (so inflected or disguised forms count too).  The network
reads windows of consecutive words from both sides, an attention layer weighs
the words of a window, and a text's score is that of its most toxic window.
Windows overlap and cover the whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.frames import with_text_columns
from pomona.llm.training import sample_per_class
from pomona.llm.words import ALPHANUMERIC, WordBlock

WINDOW, STRIDE = 32, 24
HIDDEN = 8
FEATURES = 4
GRAM = 5
_BUCKET_BITS = 18
_BATCH = 8192
_HEAD = np.uint64(0x9E3779B97F4A7C15)


def _buckets(texts: pa.Array) -> tuple[WordBlock, np.ndarray, np.ndarray]:
    """Hash buckets of each word and of the five bytes that begin at each byte of a word.

    A five-gram that leaves its word is cut there; the word's first byte stands
    apart from the same byte further in.
    """
    block = WordBlock(texts, ALPHANUMERIC, lower=True)
    shift = np.uint64(64 - _BUCKET_BITS)
    word = (block.hashes() * _HEAD >> shift).astype(np.int64)
    lengths = block.ends - block.starts
    place = np.arange(int(lengths.sum())) + np.repeat(block.starts - np.cumsum(lengths) + lengths, lengths)
    letters = block.data[place].astype(np.uint64) + np.uint64(1)
    begins = np.cumsum(lengths) - lengths
    left = np.repeat(begins + lengths, lengths) - np.arange(len(place))
    gram = letters.copy()
    for k in range(1, GRAM):
        following = np.zeros_like(letters)
        following[:-k] = letters[k:]
        gram = gram * np.uint64(257) + following * (left > k)
    gram[begins] += np.uint64(1 << 50)
    return block, word, (gram * _HEAD >> shift).astype(np.int64)


class Evidence:
    """How much more often toxic than other texts hold a word or five-gram (log odds, shrunk)."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray):
        seen = [np.zeros((2, 1 << _BUCKET_BITS)) for _ in range(2)]
        for row, label in enumerate(toxic):
            _, word, gram = _buckets(texts.slice(row, 1))
            seen[0][label, np.unique(word)] += 1
            seen[1][label, np.unique(gram)] += 1
        n = np.maximum(np.bincount(toxic, minlength=2), 1)
        # a quarter of a text of either kind has been seen beforehand, so rare entries stay near 0
        self.word, self.gram = (
            (np.log((s[1] + n[1] / n.sum()) / n[1]) - np.log((s[0] + n[0] / n.sum()) / n[0])).astype(np.float32)
            for s in seen
        )

    def features(self, texts: pa.Array) -> tuple[WordBlock, np.ndarray]:
        """One column of inputs for each word: the word's odds, its five-grams' highest and mean odds, a constant."""
        block, word, gram = _buckets(texts)
        out = np.ones((FEATURES, len(block)), np.float32)
        if len(block):
            lengths = block.ends - block.starts
            begins = np.cumsum(lengths) - lengths
            odds = self.gram[gram]
            out[0] = self.word[word]
            out[1] = np.maximum.reduceat(odds, begins)
            out[2] = np.add.reduceat(odds, begins) / lengths
        return block, out


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and text of each window; every text has one at least, a last one may be short."""
    n = np.diff(first)
    per_text = np.maximum(1, -(-(n - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(n)), per_text)
    begin = (np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * STRIDE
    return first[text] + begin, np.minimum(WINDOW, n[text] - begin), text


def _gather(inputs: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Inputs of each window as (steps, features, windows); places after a short window are 0."""
    padded = np.concatenate([inputs, np.zeros((len(inputs), 1), np.float32)], axis=1)
    steps = np.arange(WINDOW)[:, None]
    place = np.where(steps < length, start + steps, inputs.shape[1])
    return padded[:, place].transpose(1, 0, 2)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + np.float32(0.5)


class Network:
    """Two gated recurrent layers (one per direction), attention over the steps, a logistic output."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.weights = {"attend": draw(2 * HIDDEN, scale=0.3), "out": draw(2 * HIDDEN, scale=0.3), "bias": np.full(1, -1, np.float32)}
        for side in "fb":
            self.weights[f"{side}_in"] = draw(3 * HIDDEN, FEATURES, scale=0.3)
            self.weights[f"{side}_gates"] = draw(2 * HIDDEN, HIDDEN, scale=0.3)
            self.weights[f"{side}_state"] = draw(HIDDEN, HIDDEN, scale=0.3)

    def _run(self, side: str, x: np.ndarray, keep: list | None) -> np.ndarray:
        w_in, w_gates, w_state = (self.weights[f"{side}_{k}"] for k in ("in", "gates", "state"))
        steps = range(WINDOW) if side == "f" else range(WINDOW - 1, -1, -1)
        states = np.empty((WINDOW, HIDDEN, x.shape[2]), np.float32)
        h = np.zeros((HIDDEN, x.shape[2]), np.float32)
        for t in steps:
            given = w_in @ x[t]
            gates = _sigmoid(given[: 2 * HIDDEN] + w_gates @ h)
            update, reset = gates[:HIDDEN], gates[HIDDEN:]
            candidate = np.tanh(given[2 * HIDDEN :] + w_state @ (reset * h))
            if keep is not None:
                keep.append((t, h, update, reset, candidate))
            h = h + update * (candidate - h)
            states[t] = h
        return states

    def logits(self, x: np.ndarray, length: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Log odds of each window; ``keep`` receives what the gradient needs."""
        traces = {"f": [], "b": []} if keep is not None else {"f": None, "b": None}
        states = np.concatenate([self._run(side, x, traces[side]) for side in "fb"], axis=1)
        energy = np.einsum("h,thn->tn", self.weights["attend"], states)
        energy[np.arange(WINDOW)[:, None] >= np.maximum(length, 1)] = -1e9
        attention = np.exp(energy - energy.max(0))
        attention /= attention.sum(0)
        pooled = np.einsum("tn,thn->hn", attention, states)
        if keep is not None:
            keep |= {"traces": traces, "states": states, "attention": attention, "pooled": pooled}
        return self.weights["out"] @ pooled + self.weights["bias"]

    def gradient(self, x: np.ndarray, length: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the weighted logistic loss over a batch of windows."""
        k: dict = {}
        error = (_sigmoid(self.logits(x, length, k)) - label) * weight
        error = (error / weight.sum()).astype(np.float32)
        grad = {"out": k["pooled"] @ error, "bias": error.sum(keepdims=True)}
        d_pooled = self.weights["out"][:, None] * error
        from_pool = np.einsum("hn,thn->tn", d_pooled, k["states"])
        d_energy = k["attention"] * (from_pool - (k["attention"] * from_pool).sum(0))
        grad["attend"] = np.einsum("tn,thn->h", d_energy, k["states"])
        d_states = k["attention"][:, None] * d_pooled + d_energy[:, None] * self.weights["attend"][:, None]
        for side, rows in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            w_gates, w_state = self.weights[f"{side}_gates"], self.weights[f"{side}_state"]
            g_in, g_gates, g_state = (np.zeros_like(self.weights[f"{side}_{k2}"]) for k2 in ("in", "gates", "state"))
            d_h = np.zeros_like(d_pooled[rows])
            for t, h, update, reset, candidate in reversed(k["traces"][side]):
                d_h = d_h + d_states[t, rows]
                d_candidate = d_h * update * (1 - candidate**2)
                d_update = d_h * (candidate - h) * update * (1 - update)
                d_gated = w_state.T @ d_candidate
                d_gates = np.concatenate([d_update, d_gated * h * reset * (1 - reset)])
                g_state += d_candidate @ (reset * h).T
                g_gates += d_gates @ h.T
                g_in += np.concatenate([d_gates, d_candidate]) @ x[t].T
                d_h = d_h * (1 - update) + d_gated * reset + w_gates.T @ d_gates
            grad |= {f"{side}_in": g_in, f"{side}_gates": g_gates, f"{side}_state": g_state}
        return grad


def _text_logits(network: Network, inputs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Highest log odds of each text's windows, and which window has them."""
    start, length, text = windows(first)
    scores = np.concatenate(
        [
            network.logits(_gather(inputs, start[i : i + _BATCH], length[i : i + _BATCH]), length[i : i + _BATCH])
            for i in range(0, len(start), _BATCH)
        ]
    )
    begins = np.searchsorted(text, np.arange(len(first) - 1))
    top = np.maximum.reduceat(scores, begins)
    order = np.lexsort((-scores, text))
    return top, order[begins], (start, length)


def train(texts: pa.Array, toxic: np.ndarray, toxic_share: float, rounds: int = 12, steps: int = 15):
    """Fit evidence on one half of the texts and the network on the other: (evidence, network).

    A toxic text need not be toxic throughout, so each round trains on the window
    of each text that scores highest so far.  ``toxic_share`` is the share of
    toxic texts where the network will be used; it weighs the two classes.
    """
    half = np.arange(len(texts)) % 2 == 0
    evidence = Evidence(texts.filter(pa.array(half)), toxic[half])
    rest, label = texts.filter(pa.array(~half)), toxic[~half]
    network = Network()
    if not 0 < label.sum() < len(label):
        return evidence, network
    block, inputs = evidence.features(rest)
    weight = np.where(label == 1, toxic_share / label.mean(), (1 - toxic_share) / (1 - label.mean())).astype(np.float32)
    moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in network.weights.items()}
    # before the first round no window stands out but by its evidence
    start, length, text = windows(block.first)
    total = np.concatenate([[0], np.cumsum(np.maximum(inputs[1], 0), dtype=float)])
    strength = total[start + length] - total[start]
    chosen = np.lexsort((-strength, text))[np.searchsorted(text, np.arange(len(rest)))]
    count = 0
    for _ in range(rounds):
        x, size = _gather(inputs, start[chosen], length[chosen]), length[chosen]
        for _ in range(steps):
            count += 1
            for name, g in network.gradient(x, size, label, weight).items():
                mean, square = moments[name]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                step = mean / (1 - 0.9**count) / (np.sqrt(square / (1 - 0.99**count)) + 1e-8)
                network.weights[name] -= np.float32(0.03) * step.astype(np.float32)
        _, chosen, _ = _text_logits(network, inputs, block.first)
    return evidence, network


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    toxic: str = "toxic",
    key: str = "doc_id",
    threshold: float = 0.3,
    max_rows_per_class: int = 3_000,
    max_training_chars: int = 20_000,
) -> DataFrame:
    """``docs`` with a toxicity ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold`` on).

    ``labels`` gives 0 or 1 in ``toxic`` for some keys of ``docs``.  The network is
    fitted on about ``max_rows_per_class`` of each, of at most
    ``max_training_chars`` characters; as the keys are chosen first, only the
    texts of the sample leave their tasks.  Scoring reads every text whole; a
    null text is scored like an empty one.  Without any label every score is 0.
    New columns replace columns of the same names.
    """
    usable = labels.where(F.col(toxic).isin(0, 1)).select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic"))
    share = usable.agg(F.avg("toxic")).first()[0]
    if share is None:
        plain = docs.select(*[docs[f"`{c}`"] for c in docs.columns if c.lower() not in ("score", "predicted")])
        return plain.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    sample = sample_per_class(usable, "toxic", "key", max_rows_per_class)
    texts = docs.where(F.length(text) <= max_training_chars).select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = texts.join(F.broadcast(sample), "key").select("key", "text", "toxic").toArrow()
    rows = rows.sort_by([("key", "ascending"), ("text", "ascending")])
    model = train(rows["text"].combine_chunks(), rows["toxic"].to_numpy(), float(share))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        evidence, network = shared.value

        def score(texts: pa.Array) -> list[pa.Array]:
            block, inputs = evidence.features(texts)
            value = _sigmoid(_text_logits(network, inputs, block.first)[0]).astype(float)
            return [pa.array(value), pa.array((value >= threshold).astype(np.int32))]

        return score

    return with_text_columns(docs, text, "score double, predicted int", prepare)
