"""A toxicity scorer: a small recurrent network over overlapping windows of words.

Each word enters by what training texts say of it as a whole and of its character
runs (how much likelier they are in toxic texts). A gated recurrent network reads
each window both ways, attention pools its states, and a text's score follows from its
worst window and from how many windows are bad. Training and scoring are numpy; a text of any length is
scored whole.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightnet.llm.batches import blocks, flat_bytes
from flightnet.llm.hashing import SpanHashes
from flightnet.llm.words import split_words

# At most so many labelled texts of either label are used for training.
MAX_TOXIC, MAX_CLEAN = 1500, 3000
WINDOW, STEP = 32, 24
STATES = 8
RUN = 7
TABLE_BITS = 18
MARKS = ".,;:!?\"'()[]*#$%&|-"
# Weight of the overall rate against the texts a word was seen in.
PRIOR = 2.0
FOLDS = 5
INPUTS = 3


@dataclass
class Words:
    """Table slots of words and of their character runs, for a block of texts."""

    slots: np.ndarray
    runs: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray


def read_words(texts: pa.Array) -> Words:
    words, ends = split_words(texts)
    data, offsets = flat_bytes(pc.utf8_trim(words, MARKS))
    # One more byte, so that a last empty word has a place of its own.
    data = np.append(data, np.uint8(0))
    spans = SpanHashes(data)
    starts = np.zeros(len(data), bool)
    starts[offsets[:-1]] = True
    at = np.arange(len(data))
    stop = np.minimum(at + RUN, np.append(np.repeat(offsets[1:], np.diff(offsets)), len(data)))
    down = np.uint64(64 - TABLE_BITS)
    runs = (spans.spans(at, stop) + starts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> down
    return Words((spans.spans(offsets[:-1], offsets[1:]) >> down).astype(np.int32), runs.astype(np.int32), offsets, ends)


def word_inputs(words: Words, by_word: np.ndarray, by_run: np.ndarray) -> np.ndarray:
    """Inputs of every word: its own evidence, and the highest and mean evidence of its character runs."""
    values = by_run[words.runs]
    sizes = np.maximum(np.diff(words.offsets), 1)
    out = np.empty((len(words.slots), INPUTS), np.float32)
    out[:, 0] = by_word[words.slots]
    out[:, 1] = np.maximum.reduceat(values, words.offsets[:-1])
    out[:, 2] = np.add.reduceat(values, words.offsets[:-1]) / sizes
    return out


def windows(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and text of every window; each word lies in one at least."""
    sizes = np.diff(ends)
    counts = np.maximum(-(-(sizes - WINDOW) // STEP), 0) + 1
    text = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return ends[text] + number * STEP, np.minimum(sizes[text] - number * STEP, WINDOW), text


def gathered(inputs: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word inputs by place in the window, and which places hold a word."""
    place = np.arange(WINDOW)[:, None]
    held = place < size
    return inputs[np.minimum(first + place, len(inputs) - 1)] * held[:, :, None], held.astype(np.float32)[:, :, None]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def read_one_way(p: dict[str, np.ndarray], way: str, x: np.ndarray, held: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of one direction after each word; ``keep`` collects what the gradient needs."""
    H = STATES
    given = x @ p["W" + way] + p["b" + way]
    h = np.zeros((x.shape[1], H), np.float32)
    states = np.empty((*x.shape[:2], H), np.float32)
    for t in range(len(x)) if way == "f" else reversed(range(len(x))):
        own = h @ p["U" + way]
        gates = _sigmoid(given[t, :, : 2 * H] + own[:, : 2 * H])
        z, r = gates[:, :H], gates[:, H:]
        c = np.tanh(given[t, :, 2 * H :] + r * own[:, 2 * H :])
        if keep is not None:
            keep.append((t, h, z, r, c, own[:, 2 * H :]))
        # Places without a word leave the state as it is.
        h = h + held[t] * (1 - z) * (c - h)
        states[t] = h
    return states


def window_logits(p: dict[str, np.ndarray], x: np.ndarray, held: np.ndarray, keep: dict | None = None) -> np.ndarray:
    ways = {way: [] for way in "fb"}
    h = np.concatenate([read_one_way(p, way, x, held, None if keep is None else ways[way]) for way in "fb"], axis=2)
    heat = np.where(held[:, :, 0] > 0, h @ p["v"], -1e9)
    weight = np.exp(heat - heat.max(0))
    weight /= weight.sum(0)
    pooled = (weight[:, :, None] * h).sum(0)
    if keep is not None:
        keep.update(ways, h=h, weight=weight, pooled=pooled)
    return pooled @ p["w"] + p["b"]


def gradients(p: dict[str, np.ndarray], x: np.ndarray, held: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss."""
    k: dict = {}
    error = (_sigmoid(window_logits(p, x, held, k)) - label) / len(label)
    h, weight, H = k["h"], k["weight"], STATES
    pooled = error[:, None] * p["w"]
    heat = (h * pooled).sum(2)
    heat = weight * (heat - (weight * heat).sum(0))
    out = {"w": k["pooled"].T @ error, "b": error.sum(), "v": np.einsum("tn,tnh->h", heat, h)}
    into = weight[:, :, None] * pooled + heat[:, :, None] * p["v"]
    for way, part in (("f", slice(0, H)), ("b", slice(H, 2 * H))):
        U, given = p["U" + way], np.zeros((*x.shape[:2], 3 * H), np.float32)
        d_u, back = np.zeros_like(U), np.zeros((x.shape[1], H), np.float32)
        for t, before, z, r, c, own in reversed(k[way]):
            back = back + into[t][:, part]
            new = held[t] * back
            dc = new * (1 - z) * (1 - c * c)
            dz = new * (before - c) * z * (1 - z)
            dr = dc * own * r * (1 - r)
            given[t] = np.concatenate([dz, dr, dc], 1)
            through = np.concatenate([dz, dr, dc * r], 1)
            d_u += before.T @ through
            back = back * (1 - held[t]) + new * z + through @ U.T
        out |= {"U" + way: d_u, "W" + way: np.einsum("tni,tng->ig", x, given), "b" + way: given.sum((0, 1))}
    return out


def fit_network(x: np.ndarray, held: np.ndarray, label: np.ndarray, p: dict | None = None, steps: int = 300, seed: int = 0) -> dict:
    """Adam over balanced batches of windows."""
    rng, H = np.random.default_rng(seed), STATES
    if p is None:
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        p = {"w": draw(2 * H), "b": np.float32(0), "v": draw(2 * H)}
        p |= {k: v for way in "fb" for k, v in {"W" + way: draw(INPUTS, 3 * H), "U" + way: draw(H, 3 * H), "b" + way: np.zeros(3 * H, np.float32)}.items()}
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    sides = [np.flatnonzero(label == y) for y in (0, 1)]
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(side, 96) for side in sides])
        g = gradients(p, x[:, rows], held[:, rows], label[rows])
        for k in p:
            first[k] = 0.9 * first[k] + 0.1 * g[k]
            second[k] = 0.99 * second[k] + 0.01 * g[k] ** 2
            p[k] = (p[k] - 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return p


def evidence(slots: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How much likelier a text is toxic if it holds a slot's word, as a shrunken log odds ratio."""
    counts = np.zeros((2, 1 << TABLE_BITS), np.float32)
    for own, y in zip(slots, toxic, strict=True):
        counts[int(y), own] += 1
    rate = (toxic.sum() + 1) / (len(toxic) + 2)
    return np.log((counts[1] + PRIOR * rate) / (counts[0] + PRIOR * (1 - rate)) * (1 - rate) / rate).astype(np.float32)


@dataclass
class ToxicityModel:
    by_word: np.ndarray
    by_run: np.ndarray
    network: dict[str, np.ndarray]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        words = read_words(texts)
        first, size, text = windows(words.ends)
        logits = all_logits(self.network, word_inputs(words, self.by_word, self.by_run), first, size)
        return _sigmoid(summary(logits, text) @ self.weights)

    def score(self, text: Column) -> Column:
        """Between 0 and 1, higher for likelier toxic; a null text counts as empty."""

        @F.arrow_udf("double")
        def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in columns:
                batch = pa.RecordBatch.from_arrays([column], ["text"])
                parts = [self.scores(part["text"]) for part in blocks([batch], "text")]
                yield pa.array(np.concatenate([*parts, np.zeros(0)]))

        return scored(text)


def all_logits(network: dict, inputs: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    return np.concatenate([window_logits(network, *gathered(inputs, first[k : k + 2048], size[k : k + 2048])) for k in range(0, len(first), 2048)])


def summary(logits: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Each text's highest window logit, how many windows are bad and how many there are (as logarithms), and a one."""
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    bad, n = np.add.reduceat(_sigmoid(logits), starts), np.diff(np.append(starts, len(text)))
    return np.stack([np.maximum.reduceat(logits, starts), np.log1p(bad), np.log(n), np.ones(len(n))], 1).astype(np.float64)


def train(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Fits a model to whole texts and their labels.

    A label is that of the whole text, so the network first learns from the window
    with the most evidence and then from the one it finds worst itself. Evidence for
    a training text comes from the other folds, as it will for new texts. With only
    one label among the texts every score is near that label's rate.
    """
    toxic = np.asarray(toxic, np.int64)
    words = [read_words(texts.slice(i, 1)) for i in range(len(texts))]
    own = [[np.unique(w.slots) for w in words], [np.unique(w.runs) for w in words]]
    full = [evidence(slots, toxic) for slots in own]
    fold = np.arange(len(words)) % FOLDS
    inputs: list[np.ndarray] = [np.zeros((0, INPUTS))] * len(words)
    for k in range(FOLDS):
        others = np.flatnonzero(fold != k)
        tables = [evidence([slots[i] for i in others], toxic[others]) for slots in own]
        for i in np.flatnonzero(fold == k):
            inputs[i] = word_inputs(words[i], *tables)
    ends = np.cumsum([0, *map(len, inputs)])
    flat = np.concatenate([*inputs, np.zeros((1, INPUTS), np.float32)])
    first, size, text = windows(ends)
    if len(np.unique(toxic)) < 2:
        rate = (toxic.sum() + 1) / (len(toxic) + 2)
        return ToxicityModel(*full, fit_network(np.zeros((WINDOW, 2, INPUTS), np.float32), np.ones((WINDOW, 2, 1), np.float32), np.array([0, 1]), steps=1), np.array([0, 0, 0, np.log(rate / (1 - rate))]))
    most = np.append(0, np.cumsum(np.maximum(flat[:, 1], 0)))
    heat, network = most[first + size] - most[first], None
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    rng = np.random.default_rng(1)
    for _ in range(3):
        order = np.lexsort((heat, text))
        worst = order[np.append(starts[1:], len(text)) - 1]
        clean = np.flatnonzero(toxic[text] == 0)
        rows = np.concatenate([worst, rng.choice(clean, min(len(clean), len(worst)), replace=False)])
        x, held = gathered(flat, first[rows], size[rows])
        network = fit_network(x, held, toxic[text[rows]].astype(np.float32), network)
        heat = all_logits(network, flat, first, size)
    return ToxicityModel(*full, network, _calibrated(summary(heat, text), toxic))


def _calibrated(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights that make the summaries fit the labels, slightly held back."""
    start = np.array([0.5, 0, 0, 0])
    b = start.copy()
    for _ in range(50):
        q = _sigmoid(x @ b)
        b -= np.linalg.solve((x * (q * (1 - q))[:, None]).T @ x + np.eye(4), x.T @ (q - toxic) + b - start)
    return b


def train_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Trains on texts of ``docs`` with a ``toxic`` label of 0 or 1 in ``labels``.

    Of either label at most ``MAX_TOXIC`` and ``MAX_CLEAN`` texts are used, chosen by a
    hash of their id. Rows without id, text or label are left out.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = [known.where(f"toxic = {y}").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for y, n in ((1, MAX_TOXIC), (0, MAX_CLEAN))]
    # The sample has a fixed size, so its ids may travel to every task.
    sample = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    # The network is trained in one task, so that the driver only ever holds the model.
    fitted = sample.select("doc_id", "text", "toxic").repartition(1).mapInArrow(_trained, "model binary").collect()
    return pickle.loads(fitted[0].model) if fitted else train(pa.array([], pa.string()), np.zeros(0))


def _trained(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [b for b in batches if b.num_rows]
    if parts:
        table = pa.Table.from_batches(parts)
        table = table.take(pc.sort_indices(table, [("doc_id", "ascending")])).combine_chunks()
        model = train(table["text"].combine_chunks(), table["toxic"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])
