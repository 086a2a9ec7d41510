"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions, gives every position a probability for each
language, and a document the mean over its positions. It is trained in NumPy by backpropagation through time
on a bounded sample of labelled documents. Texts are read whole, in windows of ``WINDOW`` bytes, so that many
windows go through the network side by side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from districtlens.llm.expressions import spare_name

WINDOW = 64
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


@dataclass
class Network:
    """Per direction: ``inputs`` (256 x 3H, a row per byte), ``states`` (H x 3H), ``bias`` (H); then the output layer.

    The 3H columns are the update gate, the reset gate and the candidate state.
    """

    languages: tuple[str, ...]
    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, languages: Sequence[str], hidden: int, rng: np.random.Generator) -> Network:
        def normal(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        weights = {}
        for way in ("forward", "backward"):
            weights[f"{way}_inputs"] = normal(256, 3 * hidden, scale=0.3)
            weights[f"{way}_states"] = normal(hidden, 3 * hidden, scale=hidden**-0.5)
            weights[f"{way}_bias"] = np.zeros(hidden, np.float32)
        weights["output"] = normal(2 * hidden, len(languages), scale=0.1)
        weights["output_bias"] = np.zeros(len(languages), np.float32)
        return cls(tuple(languages), weights)

    def read(self, codes: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """State after every byte, time x batch x H, for windows given as time x batch."""
        inputs, states, bias = (self.weights[f"{way}_{part}"] for part in ("inputs", "states", "bias"))
        given = [np.ascontiguousarray(part) for part in np.split(inputs, 3, axis=1)]
        own = [np.ascontiguousarray(part) for part in np.split(states, 3, axis=1)]
        state = np.zeros((codes.shape[1], len(states)), np.float32)
        out = np.empty((*codes.shape, len(states)), np.float32)
        for t in range(len(codes)) if way == "forward" else range(len(codes) - 1, -1, -1):
            update, reset = (_sigmoid(given[k].take(codes[t], axis=0) + state @ own[k]) for k in (0, 1))
            inner = state @ own[2] + bias
            candidate = np.tanh(given[2].take(codes[t], axis=0) + reset * inner)
            before, state = state, candidate + update * (state - candidate)
            out[t] = state
            if trace is not None:
                trace.append((t, before, update, reset, inner, candidate))
        return out

    def label(self, states: np.ndarray) -> np.ndarray:
        """Probability of every language at every position."""
        scores = states @ self.weights["output"] + self.weights["output_bias"]
        np.exp(np.clip(scores, -40, 40, out=scores), out=scores)
        scores /= scores @ np.ones((scores.shape[-1], 1), scores.dtype)
        return scores

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over positions, by backpropagation through time."""
        traces: dict[str, list] = {"forward": [], "backward": []}
        states = np.concatenate([self.read(codes, way, trace) for way, trace in traces.items()], axis=-1)
        error = self.label(states)
        error[:, np.arange(codes.shape[1]), labels] -= 1
        error /= codes.size
        flat = error.reshape(-1, error.shape[-1])
        found = {"output": states.reshape(-1, states.shape[-1]).T @ flat, "output_bias": flat.sum(axis=0)}
        into = error @ self.weights["output"].T
        size = into.shape[-1] // 2
        for way, wanted in (("forward", into[..., :size]), ("backward", into[..., size:])):
            transition = self.weights[f"{way}_states"]
            on_states, on_bias = np.zeros_like(transition), np.zeros(size, np.float32)
            on_inputs = np.empty((*codes.shape, 3 * size), np.float32)
            later = np.zeros(wanted.shape[1:], np.float32)
            for t, before, update, reset, inner, candidate in reversed(traces[way]):
                here = later + wanted[t]
                on_candidate = here * (1 - update) * (1 - candidate**2)
                on_update = here * (before - candidate) * update * (1 - update)
                on_reset = on_candidate * inner * reset * (1 - reset)
                on_inner = on_candidate * reset
                own = np.concatenate([on_update, on_reset, on_inner], axis=1)
                on_inputs[t] = np.concatenate([on_update, on_reset, on_candidate], axis=1)
                on_states += before.T @ own
                on_bias += on_inner.sum(axis=0)
                later = here * update + own @ transition.T
            by_byte = np.zeros_like(self.weights[f"{way}_inputs"])
            np.add.at(by_byte, codes.ravel(), on_inputs.reshape(-1, 3 * size))
            found |= {f"{way}_inputs": by_byte, f"{way}_states": on_states, f"{way}_bias": on_bias}
        return found

    def document_probabilities(self, texts: Sequence[bytes], block: int = 2048) -> np.ndarray:
        """Mean probability over all positions of every text; texts must not be empty."""
        total = np.zeros((len(texts), len(self.languages)))
        for codes, lengths, owners in _windows(texts, block):
            states = np.concatenate([self.read(codes, way) for way in ("forward", "backward")], axis=-1)
            chances = self.label(states)
            chances[np.arange(WINDOW)[:, None] >= lengths] = 0
            np.add.at(total, owners, chances.sum(axis=0))
        return total / np.array([len(text) for text in texts])[:, None]


def _windows(texts: Sequence[bytes], block: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Windows of all texts, up to ``block`` at a time: bytes (time x batch), real lengths and text numbers."""
    counts = np.array([-(-len(text) // WINDOW) for text in texts])
    owners = np.repeat(np.arange(len(texts)), counts)
    lengths = np.full(len(owners), WINDOW)
    lengths[np.cumsum(counts) - 1] = [len(text) - WINDOW * (n - 1) for text, n in zip(texts, counts, strict=True)]
    padded = b"".join(text.ljust(WINDOW * n, b"\0") for text, n in zip(texts, counts.tolist(), strict=True))
    codes = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW)
    for at in range(0, len(codes), block):
        part = slice(at, at + block)
        yield np.ascontiguousarray(codes[part].T), lengths[part], owners[part]


def train(
    texts: Sequence[bytes],
    labels: Sequence[str],
    hidden: int = 12,
    steps: int = 300,
    batch: int = 128,
    rate: float = 0.02,
    seed: int = 7,
) -> Network:
    """Fit a network with Adam on random windows of the texts, drawing languages equally often."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    network = Network.fresh(languages, hidden, rng)
    by_language = [
        np.vstack(
            [
                np.lib.stride_tricks.sliding_window_view(np.frombuffer(text.ljust(WINDOW, b" "), np.uint8), WINDOW)[::16]
                for text, label in zip(texts, labels, strict=True)
                if label == language
            ]
        )
        for language in languages
    ]
    first = {name: np.zeros_like(value) for name, value in network.weights.items()}
    second = {name: np.zeros_like(value) for name, value in network.weights.items()}
    for step in range(1, steps + 1):
        drawn = rng.integers(len(languages), size=batch)
        rows = np.stack([by_language[k][rng.integers(len(by_language[k]))] for k in drawn])
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for name, slope in network.gradients(np.ascontiguousarray(rows.T), drawn).items():
            first[name] += 0.1 * (slope - first[name])
            second[name] += 0.01 * (slope**2 - second[name])
            scaled = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
            network.weights[name] -= (pace * scaled).astype(np.float32)
    return network


def labelled_sample(labelled: DataFrame, per_language: int = 400, piece: int = 512) -> tuple[list[bytes], list[str]]:
    """A part of ``piece`` characters of about ``per_language`` documents of every language.

    Documents are chosen by the hash of their id, at a rate that follows from counting each language.
    """
    usable = labelled.select("doc_id", "text", "lang").dropna(subset=["text", "lang"]).where("text != ''")
    counts = dict(usable.groupBy("lang").count().collect())
    if not counts:
        return [], []
    rates = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    start = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.greatest(F.length("text") - piece, F.lit(1)).cast("long"))
    chosen = usable.where(place / (1 << 30) < rates[F.col("lang")]).select(
        "lang", "doc_id", F.col("text").substr(start.cast("int") + 1, F.lit(piece)).alias("part")
    )
    rows = sorted(chosen.collect(), key=lambda row: (row.lang, str(row.doc_id), row.part))
    return [row.part.encode() for row in rows], [row.lang for row in rows]


def identify_language(documents: DataFrame, labelled: DataFrame, per_language: int = 400) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the likeliest language of every text and its mean probability.

    The network is fitted on about ``per_language`` rows per language of ``labelled`` (``doc_id``, ``text``,
    ``lang``; null texts and languages are left out) and sees nothing but the text. A null text, one without a
    letter, or any text when nothing is labelled, is ``und`` with a score of 0. Input columns with the new
    names are replaced.
    """
    texts, labels = labelled_sample(labelled, per_language)
    network = train(texts, labels) if texts else None

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(column: pa.Array) -> pa.Array:
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])
        out = []
        for at in range(0, len(column), 256):
            texts = [text.as_py() or b"" for text in column.slice(at, 256).cast(pa.binary())]
            full = [i for i, text in enumerate(texts) if text]
            found = [{"lang": UNKNOWN, "score": 0.0}] * len(texts)
            if network and full:
                chances = network.document_probabilities([texts[i] for i in full])
                for i, row in zip(full, chances, strict=True):
                    found[i] = {"lang": network.languages[row.argmax()], "score": min(1.0, float(row.max()))}
            out += found
        return pa.array(out, kind)

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = spare_name(documents, "found")
    predicted = documents.withColumn(found, predict("text"))
    return predicted.withColumns(
        {
            "lang_pred": F.when(readable, F.col(found)["lang"]).otherwise(UNKNOWN),
            "score": F.when(readable, F.col(found)["score"]).otherwise(0.0),
        }
    ).drop(found)
