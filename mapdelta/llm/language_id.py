"""Identifies languages with a small convolutional network over bytes.

Filters of several widths slide over windows of a text; the strongest answer of
each filter in a window goes to a softmax over languages.  The network is
trained here, on windows of labelled texts, and sees every window of a text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapdelta.llm.spans import text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
#: filters of each width
FILTERS = 8
#: windows that go through the network together
TOGETHER = 1024


class Network(NamedTuple):
    """``filters[width][place, byte, filter]`` and the softmax over ``languages``."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray


def identify_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 600) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs (text)``, in place of such columns.

    Learns from about ``per_language`` texts of each language of ``labelled
    (doc_id, text, lang)``, eight windows each at most.  A text that is null or
    has no letters, and every text if nothing is labelled, is ``und`` (1.0).
    """
    docs = docs.drop("lang_pred", "score")
    network = train(*_windows(labelled, per_language))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.mapInArrow(_predict(network), f"{schema}, lang_pred string, score double")
    return found.withColumns({
        "lang_pred": F.when(known, F.col("lang_pred")).otherwise("und"), "score": F.when(known, F.col("score")).otherwise(1.0)
    })


def _windows(labelled: DataFrame, per_language: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows (rows of bytes) of a sample of labelled texts, and their languages."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return np.zeros((0, WINDOW), np.uint8), np.zeros(0, object)
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))))
    chosen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(10**6)) < shares[F.col("lang")] * 10**6
    found = labelled.where(chosen).select("lang", "text").mapInArrow(_cut, "lang string, piece binary").toPandas()
    found = found.sort_values(["lang", "piece"])
    return np.frombuffer(b"".join(found["piece"]), np.uint8).reshape(-1, WINDOW), found["lang"].to_numpy()


def _cut(batches):
    for batch in batches:
        langs, pieces = [], []
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            data = text.as_py().encode()
            random = np.random.default_rng(len(data))
            for at in random.integers(0, max(1, len(data) - WINDOW + 1), min(8, -(-len(data) // WINDOW))):
                langs.append(lang)
                pieces.append(data[at : at + WINDOW].ljust(WINDOW))
        yield pa.RecordBatch.from_pydict({"lang": pa.array(langs, pa.string()), "piece": pa.array(pieces, pa.binary())})


def train(windows: np.ndarray, langs: np.ndarray, epochs: int = 12, rate: float = 0.01, seed: int = 0) -> Network:
    """Trains a network with Adam; languages weigh the same whatever their share."""
    random = np.random.default_rng(seed)
    languages, answers, counts = np.unique(langs.astype(str), return_inverse=True, return_counts=True)
    params = [random.normal(0, 0.3, (width, 256, FILTERS)) for width in WIDTHS]
    params += [random.normal(0, 0.3, (len(WIDTHS) * FILTERS, len(languages))), np.zeros(len(languages))]
    means, squares, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs if len(languages) > 1 else 0):
        order = random.permutation(len(windows))
        for at in range(0, len(order), 64):
            own = order[at : at + 64]
            step += 1
            slopes = _slopes(params, windows[own], answers[own], 1 / counts[answers[own]] * counts.mean())
            for p, slope, mean, square in zip(params, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                p -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    filters = {width: p.astype(np.float32) for width, p in zip(WIDTHS, params, strict=False)}
    return Network(languages.tolist(), filters, params[-2].astype(np.float32), params[-1].astype(np.float32))


def _slopes(params: list[np.ndarray], windows: np.ndarray, answers: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Slopes of the weighted cross-entropy; only the strongest place of a filter has one."""
    pooled, places = [], []
    for width, filters in zip(WIDTHS, params, strict=False):
        answer = sum(filters[k][windows[:, k : WINDOW - width + 1 + k]] for k in range(width))
        places.append(answer.argmax(1))
        pooled.append(answer.max(1))
    hidden = np.tanh(np.concatenate(pooled, 1))
    off = softmax(hidden @ params[-2] + params[-1])
    off[np.arange(len(answers)), answers] -= 1
    off *= weight[:, None] / len(answers)
    back = (off @ params[-2].T) * (1 - hidden * hidden)
    slopes = []
    for i, (width, place) in enumerate(zip(WIDTHS, places, strict=True)):
        slope = np.zeros_like(params[i])
        own = back[:, i * FILTERS : (i + 1) * FILTERS]
        for k in range(width):
            np.add.at(slope[k], (windows[np.arange(len(windows))[:, None], place + k], np.arange(FILTERS)), own)
        slopes.append(slope)
    return [*slopes, hidden.T @ off, off.sum(0)]


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def _pairs(filters: np.ndarray) -> np.ndarray:
    """Answers to two bytes at once, for all pairs of bytes."""
    return (filters[0][:, None] + filters[1][None]).reshape(65536, -1)


def _predict(network: Network):
    def run(batches):
        if not network.languages:
            for batch in batches:
                extra = [pa.nulls(len(batch), pa.string()), pa.array(np.zeros(len(batch)))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *extra], [*batch.schema.names, "lang_pred", "score"])
            return
        two, three, four = (network.filters[width] for width in WIDTHS)
        tables = [_pairs(two), _pairs(three), _pairs(four[:2]), _pairs(four[2:])]
        for batch in batches:
            chances = _chances(network, tables, three[2], *text_bytes(batch.column("text")))
            langs = pa.array(np.array(network.languages, object)[chances.argmax(1)], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, langs, pa.array(chances.max(1).astype(float))], [*batch.schema.names, "lang_pred", "score"]
            )

    return run


def _chances(network: Network, tables: list[np.ndarray], last: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The mean of all windows' answers for each text, weighted by their lengths."""
    counts = -(-np.diff(bounds) // WINDOW)
    text = np.repeat(np.arange(len(counts)), counts)
    starts = bounds[text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    stops = np.minimum(starts + WINDOW, bounds[text + 1])
    total = np.zeros((len(counts), len(network.languages)))
    padded = np.concatenate([data, np.full(WINDOW, 0x20, np.uint8)])
    for at in range(0, len(text), TOGETHER):
        own = slice(at, at + TOGETHER)
        place = starts[own, None] + np.arange(WINDOW)
        windows = np.where(place < stops[own, None], padded[place], 0x20).astype(np.int32)
        pair = windows[:, :-1] << 8 | windows[:, 1:]
        pooled = np.concatenate([
            tables[0][pair].max(1), (tables[1][pair[:, :-1]] + last[windows[:, 2:]]).max(1), (tables[2][pair[:, :-2]] + tables[3][pair[:, 2:]]).max(1)
        ], 1)
        chance = softmax(np.tanh(pooled) @ network.weights + network.bias)
        np.add.at(total, text[own], chance * (stops - starts)[own, None])
    return total / np.maximum(total.sum(1, keepdims=True), 1e-9)
