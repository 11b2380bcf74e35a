"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over windows of a fixed number of bytes; each filter's strongest
response in a window goes to a softmax over the languages. The network is trained with numpy on a
bounded sample of labelled windows and then applied to all windows of every text. A filter over
one-hot bytes is a sum of table rows, so responses are looked up, two bytes at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcare.llm.common import leaves_columns
from fleetcare.llm.text import LOWER, blocks

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Labelled documents, and windows of each, that the network is trained on.
TRAIN_DOCS, TRAIN_WINDOWS = 4000, 3
EPOCHS, BATCH, RATE = 4, 64, 0.01
#: Mean probability under which a document's language counts as unknown to the corpus stage.
LEAST_SCORE = 0.4
UNKNOWN = "und"
#: Windows whose responses are computed at a time.
STEP = 1024


@dataclass
class Network:
    """Per width a table [offset, byte, filter]; then a linear layer from all filters to the languages."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def __post_init__(self) -> None:
        self.pairs: list[tuple[int, np.ndarray]] | None = None

    def responses(self, x: np.ndarray) -> list[np.ndarray]:
        """Per width the responses [window, position, filter] for windows of bytes."""
        out = []
        for table in self.filters:
            n = x.shape[1] - len(table) + 1
            r = np.take(table[0], x[:, :n], axis=0)
            for j in range(1, len(table)):
                r += np.take(table[j], x[:, j:j + n], axis=0)
            out.append(r)
        return out

    def pooled(self, x: np.ndarray) -> np.ndarray:
        """The strongest response of each filter in each window, at least 0."""
        if self.pairs is None:
            self.pairs = [(j, (t[j][:, None] + t[j + 1][None]).reshape(1 << 16, -1) if j + 1 < len(t) else t[j])
                          for t in self.filters for j in range(0, len(t), 2)]
        two = (x[:, :-1].astype(np.int32) << 8) | x[:, 1:]
        out, parts = [], iter(self.pairs)
        for table in self.filters:
            n, r = x.shape[1] - len(table) + 1, None
            for _ in range(0, len(table), 2):
                j, rows = next(parts)
                got = np.take(rows, (two if len(rows) > 256 else x)[:, j:j + n], axis=0)
                r = got if r is None else np.add(r, got, out=r)
            out.append(r.max(axis=1))
        return np.maximum(np.concatenate(out, axis=1), 0)

    def chances(self, x: np.ndarray) -> np.ndarray:
        z = self.pooled(x) @ self.weights + self.bias
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def train(x: np.ndarray, y: np.ndarray, languages: list[str], seed: int = 1) -> Network:
    """Fit the network to windows ``x`` (bytes) with language numbers ``y`` by Adam on the cross-entropy."""
    rng = np.random.default_rng(seed)
    net = Network(languages, [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                  rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
                  np.zeros(len(languages), np.float32))
    params = [*net.filters, net.weights, net.bias]
    mean, var, t = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(x))
        for i in range(0, len(x), BATCH):
            xb, yb = x[order[i:i + BATCH]], y[order[i:i + BATCH]]
            rows, cols = np.arange(len(xb))[:, None], np.arange(FILTERS)
            responses = net.responses(xb)
            best = [r.argmax(axis=1) for r in responses]
            top = np.concatenate([r[rows, b, cols] for r, b in zip(responses, best)], axis=1)
            h = np.maximum(top, 0)
            z = h @ net.weights + net.bias
            z = np.exp(z - z.max(axis=1, keepdims=True))
            z /= z.sum(axis=1, keepdims=True)
            z[np.arange(len(yb)), yb] -= 1
            z /= len(yb)
            back = (z @ net.weights.T) * (top > 0)
            grads = []
            for k, (table, b) in enumerate(zip(net.filters, best)):
                g, own = np.zeros_like(table), back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(len(table)):
                    np.add.at(g[j], (xb[rows, b + j], cols), own)
                grads.append(g)
            grads += [h.T @ z, z.sum(axis=0)]
            t += 1
            for p, g, m, v in zip(params, grads, mean, var):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= RATE * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return net


def windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the documents, the last of each filled up with spaces, and the bytes that are the text's own."""
    size = ends - starts
    count = -(-size // WINDOW)
    out = np.full(int(count.sum()) * WINDOW, 32, np.uint8)
    at = (np.cumsum(count) - count) * WINDOW
    for s, e, a in zip(starts.tolist(), ends.tolist(), at.tolist()):
        out[a:a + e - s] = data[s:e]
    own = np.full(int(count.sum()), WINDOW)
    full = count > 0
    own[np.cumsum(count)[full] - 1] = (size - (count - 1) * WINDOW)[full]
    return out.reshape(-1, WINDOW), own


def _predict(net: Network) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches):
            x, own = windows(b.data, b.starts, b.ends)
            chance = np.zeros((len(x), len(net.languages)))
            for i in range(0, len(x), STEP):
                chance[i:i + STEP] = net.chances(x[i:i + STEP])
            doc = np.repeat(np.arange(len(b.starts)), -(-(b.ends - b.starts) // WINDOW))
            total = np.stack([np.bincount(doc, chance[:, k] * own, len(b.starts)) for k in range(len(net.languages))], axis=1)
            total /= np.maximum(b.ends - b.starts, 1)[:, None]
            rows = b.rows()
            yield pa.RecordBatch.from_arrays([
                *[rows.column(c) for c in rows.schema.names],
                pa.array(net.languages).take(pa.array(total.argmax(axis=1))), pa.array(np.clip(total.max(axis=1), 0, 1))],
                names=[*rows.schema.names, "lang_pred", "score"])
    return run


def fit(labelled: DataFrame, docs: int = TRAIN_DOCS) -> Network | None:
    """Train on ``TRAIN_WINDOWS`` windows of each of ``docs`` documents, picked by a hash; None without labels.

    ``labelled`` has doc_id, text and lang. The sample's bound is a parameter; a few thousand
    documents tell languages apart however large the corpus is. Only about twice as many leave their tasks.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    pick, share = F.xxhash64("doc_id", "lang", "text"), min(1.0, 2 * docs / max(1, labelled.count()))
    n = F.greatest(F.char_length("text"), F.lit(1))
    parts = [F.substr("text", (F.pmod(F.xxhash64("doc_id", F.lit(i)), n) * F.lit(i > 0).cast("int") + 1).cast("int"), F.lit(WINDOW))
             for i in range(TRAIN_WINDOWS)]
    sample = (labelled.filter(F.pmod(pick, F.lit(1 << 30)) < int(share * (1 << 30)))
              .select("lang", pick.alias("pick"), F.array(*parts).alias("parts"))
              .orderBy("pick", "lang", "parts").limit(docs).collect())
    pairs = [(r["lang"], p.encode()[:WINDOW]) for r in sample for p in r["parts"] if len(p) >= 8]
    if not pairs:
        return None
    languages = sorted({lang for lang, _ in pairs})
    x = np.stack([LOWER[np.frombuffer(p.ljust(WINDOW), np.uint8)] for _, p in pairs])
    return train(x, np.array([languages.index(lang) for lang, _ in pairs]), languages)


def held_out() -> Column:
    """Documents that never take part in training."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def lettered() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame) -> DataFrame:
    """``docs`` with held_out, lang_pred and score; the lang column trains the network and predicts nothing.

    lang_pred is the language with the largest mean probability over all windows of the text, and
    score that mean. It is ``und``, with score 0, for null texts, texts without a letter, and all
    texts if nothing is labelled.
    """
    return _identified(docs, fit(docs.filter(~held_out())))


def _identified(docs: DataFrame, net: Network | None) -> DataFrame:
    names = [c for c in docs.columns if c not in ("lang_pred", "score", "held_out")]
    docs = docs.select(*names)
    if net is None:
        return docs.select("*", held_out().alias("held_out"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(_predict(net), schema).select(
        *names, held_out().alias("held_out"),
        F.when(lettered(), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(lettered(), F.col("score")).otherwise(0.0).alias("score"))


@leaves_columns
def known_language(docs: DataFrame, languages: Sequence[str] | None = None, least_score: float = LEAST_SCORE) -> DataFrame:
    """The documents predicted to be in one of ``languages`` (None: any that was learned) with ``least_score`` at least.

    Texts without a letter go. Where no label could train a network, no language is known to be
    wrong: all documents with a letter stay.
    """
    net = fit(docs.filter(~held_out()))
    if net is None:
        return docs.filter(lettered())
    wanted = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)
    if languages is not None:
        wanted &= F.col("lang_pred").isin(*languages)
    return _identified(docs, net).filter(wanted).select(*docs.columns)
