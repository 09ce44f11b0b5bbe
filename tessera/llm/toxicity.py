"""Toxicity of whole texts: a bidirectional gated recurrent network with attention pooling.

Each word comes in as the sum of three vectors: one for the word, and two for the characters it
begins with, so that unseen forms of a known stem are recognised. Two gated recurrent layers read a
window of ``WINDOW`` words in both directions, attention weighs their states, and a text scores as its
most toxic window. Windows overlap and cover the whole text.

The network is trained in numpy on the driver, from a sample of labelled documents of fixed size.
Labels are known for documents, not windows, so each epoch trains on the window of each document
that scores highest at the time. Scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessera.llm.word_scan import mix, scan, slices

#: Labelled documents to train on, at most, of either kind; those with the least hashes are taken.
TOXIC_SAMPLE, CLEAN_SAMPLE = 1500, 3000
#: Longer labelled documents are not used for training.
TRAINING_WORDS = 4000
WINDOW, STEP = 64, 48
BUCKETS = 1 << 15
INPUTS = 3
WIDTH = 6
EPOCHS = 5
BATCH = 128


def word_inputs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(a row of ``INPUTS`` bucket numbers for each word, n + 1 word offsets of the texts)."""
    words = scan(texts)
    buckets = [words.hashes()]
    end = words.end
    for size in (4, 3):
        words.end = np.minimum(end, words.start + size)
        buckets.append(mix(words.hashes() + np.uint64(size)))
    table = np.stack([(b >> np.uint64(49)).astype(np.int32) + i * BUCKETS for i, b in enumerate(buckets)], axis=1)
    return table, words.first


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, number of words, text) of every window; texts without words have none."""
    counts = np.diff(first)
    steps = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STEP)), 0)
    text = np.repeat(np.arange(len(counts)), steps)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps)
    # The last window ends with the text.
    inner = np.minimum(turn * STEP, np.maximum(0, counts[text] - WINDOW))
    return first[:-1][text] + inner, np.minimum(counts[text], WINDOW), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """The recurrent network; ``parameters`` are numpy arrays, so it travels to tasks as it is."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.4 / np.sqrt(shape[0]) if len(shape) > 1 else 0.1, shape).astype(np.float32)
        self.parameters = {"embedding": (draw(INPUTS * BUCKETS, WIDTH) * 10).astype(np.float32)}
        for way in ("forth", "back"):
            self.parameters |= {f"{way}_in": draw(WIDTH, 3 * WIDTH) * 2, f"{way}_state": draw(WIDTH, 3 * WIDTH) * 2, f"{way}_bias": np.zeros(3 * WIDTH, np.float32)}
        self.parameters |= {"attention": draw(2 * WIDTH), "out": draw(2 * WIDTH) * 5, "bias": np.full(1, -1, np.float32)}
        self.prior = 0.0

    def _read(self, way: str, x: np.ndarray, mask: np.ndarray, keep: list | None) -> np.ndarray:
        """States (step, window, unit) of one direction."""
        p, h = self.parameters, np.zeros(x.shape[1:], np.float32)
        inward = x @ p[f"{way}_in"] + p[f"{way}_bias"]
        states = np.empty_like(x)
        for t in range(len(x)) if way == "forth" else range(len(x) - 1, -1, -1):
            a = h @ p[f"{way}_state"]
            gates = 1 / (1 + np.exp(-(inward[t, :, : 2 * WIDTH] + a[:, : 2 * WIDTH])))
            z, r = gates[:, :WIDTH], gates[:, WIDTH:]
            n = np.tanh(inward[t, :, 2 * WIDTH :] + r * a[:, 2 * WIDTH :])
            if keep is not None:
                keep.append((t, h, a[:, 2 * WIDTH :], z, r, n))
            h = h + mask[t] * (1 - z) * (n - h)
            states[t] = h
        return states

    def logits(self, inputs: np.ndarray, start: np.ndarray, size: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """A logit for each window of the words ``inputs``."""
        p = self.parameters
        steps = np.arange(int(size.max()))[:, None]
        mask = (steps < size).astype(np.float32)[:, :, None]
        at = inputs[np.minimum(start + steps, start + size - 1)]
        x = p["embedding"][at[:, :, 0]]
        for i in range(1, INPUTS):
            x += p["embedding"][at[:, :, i]]
        traces = {way: [] if keep is not None else None for way in ("forth", "back")}
        states = np.concatenate([self._read(way, x, mask, traces[way]) for way in traces], axis=2)
        weight = np.exp(np.clip(states @ p["attention"], -30, 30)) * mask[:, :, 0]
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if keep is not None:
            keep |= {"at": at, "x": x, "mask": mask, "states": states, "weight": weight, "pooled": pooled, "traces": traces}
        return pooled @ p["out"] + p["bias"][0]

    def gradients(self, inputs: np.ndarray, start: np.ndarray, size: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log-loss over the windows."""
        p, k = self.parameters, {}
        error = ((_sigmoid(self.logits(inputs, start, size, k)) - toxic) / len(toxic)).astype(np.float32)
        out = {"out": k["pooled"].T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * p["out"]
        d_weight = np.einsum("nh,tnh->tn", d_pooled, k["states"])
        d_score = k["weight"] * (d_weight - (k["weight"] * d_weight).sum(0))
        out["attention"] = np.einsum("tn,tnh->h", d_score, k["states"])
        d_states = k["weight"][:, :, None] * d_pooled + d_score[:, :, None] * p["attention"]
        d_x = np.zeros_like(k["x"])
        for way, own in (("forth", slice(0, WIDTH)), ("back", slice(WIDTH, None))):
            d_h, d_in = np.zeros(k["x"].shape[1:], np.float32), np.zeros((*k["x"].shape[:2], 3 * WIDTH), np.float32)
            d_state = np.zeros_like(p[f"{way}_state"])
            for t, h, a, z, r, n in reversed(k["traces"][way]):
                d_h = d_h + d_states[t, :, own]
                d_new = d_h * k["mask"][t]
                d_n = d_new * (1 - z) * (1 - n * n)
                gates = np.concatenate([d_new * (h - n) * z * (1 - z), d_n * a * r * (1 - r), d_n], axis=1)
                d_in[t] = gates
                d_a = np.concatenate([gates[:, : 2 * WIDTH], d_n * r], axis=1)
                d_state += h.T @ d_a
                d_h = d_h - d_new * (1 - z) + d_a @ p[f"{way}_state"].T
            out |= {f"{way}_in": np.einsum("tnd,tng->dg", k["x"], d_in), f"{way}_state": d_state, f"{way}_bias": d_in.sum((0, 1))}
            d_x += d_in @ p[f"{way}_in"].T
        rows, place = np.unique(k["at"], return_inverse=True)
        summed = np.zeros((len(rows), WIDTH), np.float32)
        for i in range(INPUTS):
            np.add.at(summed, place.reshape(k["at"].shape)[:, :, i].ravel(), d_x.reshape(-1, WIDTH))
        return out | {"embedding": (rows, summed)}

    def scores(self, inputs: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Score of each text: that of its most toxic window, or the share of toxic labels if it has no words."""
        start, size, text = windows(first)
        out = np.full(len(first) - 1, -np.inf)
        for i in range(0, len(start), 2048):
            part = slice(i, i + 2048)
            np.maximum.at(out, text[part], self.logits(inputs, start[part], size[part]))
        return np.where(np.diff(first) > 0, _sigmoid(out), self.prior)


def fit(inputs: np.ndarray, first: np.ndarray, toxic: np.ndarray, epochs: int = EPOCHS, seed: int = 1) -> Network:
    """Train on texts given by their words' ``inputs`` and a 0/1 label each. With labels of one kind or
    none, every text scores as the share of toxic labels."""
    net = Network(seed)
    net.prior = float(toxic.mean()) if len(toxic) else 0.0
    start, size, text = windows(first)
    if not len(start) or toxic.min() == toxic.max():
        net.prior, net.parameters["out"][:] = net.prior, 0
        net.parameters["bias"][0] = np.log((net.prior + 1e-6) / (1 - net.prior + 1e-6))
        return net
    # One unit of the embedding begins as how much more often toxic texts hold the bucket.
    seen = np.unique(np.stack([np.repeat(np.repeat(np.arange(len(toxic)), np.diff(first)), INPUTS), inputs.ravel()]), axis=1)
    counts = [np.bincount(seen[1][toxic[seen[0]] == label], minlength=INPUTS * BUCKETS) for label in (0, 1)]
    odds = np.log((counts[1] + 0.5) / (toxic.sum() + 1) / ((counts[0] + 0.5) / ((1 - toxic).sum() + 1)))
    odds[counts[0] + counts[1] < 3] = 0
    net.parameters["embedding"] *= 0.05
    net.parameters["embedding"][:, 0] = np.clip(odds, -1, 4) / 2
    rng = np.random.default_rng(seed)
    total = np.concatenate([[0], np.cumsum(np.clip(odds, 0, 4)[inputs].sum(1))])
    value = total[start + size] - total[start]
    moments: dict[str, list] = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.parameters.items()}
    step = 0
    for epoch in range(epochs):
        if epoch:
            value = np.concatenate([net.logits(inputs, start[i : i + 2048], size[i : i + 2048]) for i in range(0, len(start), 2048)])
        order = np.lexsort((-value, text))
        top = order[np.concatenate([[True], text[order][1:] != text[order][:-1]])]
        # Clean texts are clean throughout, so any of their windows may serve.
        others = rng.choice(np.flatnonzero(toxic[text] == 0), len(top) // 2)
        chosen = rng.permutation(np.concatenate([top, others]))
        for i in range(0, len(chosen), BATCH):
            part, step = chosen[i : i + BATCH], step + 1
            for name, grad in net.gradients(inputs, start[part], size[part], toxic[text[part]]).items():
                rows, grad = grad if name == "embedding" else (slice(None), grad)
                mean, square = moments[name]
                mean[rows] = 0.9 * mean[rows] + 0.1 * grad
                square[rows] = 0.99 * square[rows] + 0.01 * grad * grad
                rate = 0.02 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                net.parameters[name][rows] -= rate * mean[rows] / (np.sqrt(square[rows]) + 1e-7)
    return net


def train(docs: DataFrame, labels: DataFrame) -> Network:
    """Train on ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic`` 0/1) covers.

    At most ``TOXIC_SAMPLE`` and ``CLEAN_SAMPLE`` documents are used. A document with several labels is
    toxic if one of them says so; null labels and ids are ignored.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("label"))
    by_hash = lambda label, n: known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    sample = by_hash(1, TOXIC_SAMPLE).unionByName(by_hash(0, CLEAN_SAMPLE))

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                inputs, first = word_inputs(part.column("text"))
                short = np.flatnonzero(np.diff(first) <= TRAINING_WORDS)
                rows = [inputs[first[i] : first[i + 1]].ravel() for i in short]
                yield pa.RecordBatch.from_arrays([part.column("label").take(pa.array(short)), pa.array(rows, pa.list_(pa.int32()))], ["label", "inputs"])

    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")
    found = chosen.mapInArrow(run, "label int, inputs array<int>").toArrow()
    rows = found.column("inputs").combine_chunks()
    first = np.concatenate([[0], np.cumsum(np.asarray(rows.value_lengths()).astype(np.int64) // INPUTS)]) if len(rows) else np.zeros(1, np.int64)
    return fit(np.asarray(rows.flatten()).reshape(-1, INPUTS), first, np.asarray(found.column("label").combine_chunks()).astype(np.int64))


def toxicity_scores(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with a column ``toxicity`` (0 to 1) from its column ``text``, in place of any such column.
    A text that is null or has no words scores as the share of toxic training labels."""
    sent = docs.sparkSession.sparkContext.broadcast(network)  # of fixed size, about 2 MB

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                scores = sent.value.scores(*word_inputs(part.column(place)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], [*part.schema.names, "toxicity"])

    kept = docs.drop("toxicity")
    place = kept.columns.index("text")
    return kept.mapInArrow(run, StructType([*kept.schema, StructField("toxicity", DoubleType())]))


def drop_toxic(docs: DataFrame, network: Network, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those whose ``text`` scores ``threshold`` or more. Texts without words stay."""
    sent, place = docs.sparkSession.sparkContext.broadcast(network), docs.columns.index("text")

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                inputs, first = word_inputs(part.column(place))
                clean = (sent.value.scores(inputs, first) < threshold) | (np.diff(first) == 0)
                yield part.filter(pa.array(clean))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document, learned from labels that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    network = train(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out()))
    scores = toxicity_scores(docs.select("doc_id", "text"), network)
    return scores.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
