"""Scores texts for toxicity with two character models that share what is rare.

Each class has its own Kneser-Ney model of characters after the three before
them; both back off to the same continuation counts, so expressions rare in
both say little.  Characters are read as 64 symbols, so a table of all possible
grams has 2**24 entries, whatever the size of the corpus.  A text's score comes from the passage where the toxic model's
log-likelihood, divided by the passage's length, exceeds the ordinary one most.
The more passages a text has, the higher the most toxic of them comes out by
chance, so scores are fitted to texts of all lengths, joined ones included.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapdelta.llm.spans import SPAN_BYTES, text_bytes
from mapdelta.llm.tables import Marks, stored

#: bytes whose likelihoods are added up and divided by their number
PASSAGE = 20
#: bits of a symbol; a gram has four symbols
BITS = 6
DISCOUNT = 0.75
CLASSES = ("ordinary", "toxic")



def _symbols() -> np.ndarray:
    """The symbol of each byte: letters without case, digits as one, and kinds of punctuation.

    Bytes outside ASCII keep their five low bits, which tells letters of most
    alphabets apart but for their case.
    """
    symbols = np.zeros(256, np.uint32)  # white space and control characters
    symbols[0x21:0x7F] = 28
    for number, members in ((27, "0123456789"), (29, ".,;:!?"), (30, "'\"-_"), (31, "@#$%&*")):
        symbols[[ord(c) for c in members]] = number
    symbols[0x41:0x5B] = symbols[0x61:0x7B] = np.arange(1, 27)
    symbols[0x80:] = 32 + np.arange(128) % 32
    return symbols


SYMBOLS = _symbols()


def score_toxicity(docs: DataFrame, labelled: DataFrame, most: int = 3000) -> DataFrame:
    """Adds ``score`` (0 to 1) to every row of ``docs (doc_id, text)``; a column of that name is replaced.

    Both models learn from all texts of ``docs`` that ``labelled (doc_id,
    toxic)`` names.  A model of each half then scores up to ``most`` texts of
    each class from the other half, which fits scores to labels.  Without labels
    of both classes all scores are 0.  Null and empty texts are scored like a
    text without any toxic passage.
    """
    return _scored(docs.drop("score"), labelled, most).withColumnRenamed("__score", "score")


def _scored(docs: DataFrame, labelled: DataFrame, most: int = 3000) -> DataFrame:
    ids = labelled.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id IS NOT NULL AND toxic IN (0, 1)").distinct()
    ids = ids.withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int"))
    texts = docs.select("doc_id", "text")
    grams = stored(_gram_counts(texts, ids), "toxicity-grams")
    model, slope = _model(grams, (0, 1)), None
    if model is not None:
        slope = (4.0, 0.0, -2.0)  # with a single labelled text there is nothing to fit to
        halves = [_model(grams, (1 - half,)) for half in (0, 1)]
        if all(half is not None for half in halves):
            sample = texts.join(F.broadcast(_sample(ids, most)), "doc_id").select("half", "toxic", "text")
            fits = sample.mapInArrow(_held_out(halves), "toxic int, ratio double, length double").toPandas()
            slope = logistic(*with_longer(*(fits[name].to_numpy() for name in ("ratio", "length", "toxic"))))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_score(model, slope), f"{schema}, __score double")


def drop_toxic(docs: DataFrame, labelled: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Drops documents whose score reaches ``threshold``."""
    return _scored(docs, labelled).where(F.col("__score") < threshold).select(docs.columns)


def _sample(ids: DataFrame, most: int) -> DataFrame:
    """At most ``most`` labelled ids of each class, chosen by hash."""
    chosen = [ids.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id")).limit(most) for k in (0, 1)]
    return chosen[0].union(chosen[1])


def _gram_counts(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """How often each gram occurs in the labelled texts, by class and half."""
    marks = Marks(ids.select(F.xxhash64("doc_id").alias("key")), "key")
    keyed = texts.select(F.xxhash64("doc_id").alias("key"), "doc_id", "text")
    # most texts without a label are left out before the exchange
    maybe = keyed.mapInArrow(_marked(marks), keyed.schema)
    # labels grow with the texts, so they are never broadcast
    taught = maybe.join(ids.hint("shuffle_hash"), "doc_id").select("half", "toxic", "text")
    counts = taught.mapInArrow(_count, "half int, toxic int, gram long, n long")
    sums = [
        F.sum(F.when((F.col("toxic") == k) & (F.col("half") == half), F.col("n")).otherwise(0)).alias(f"{name}{half}")
        for k, name in enumerate(CLASSES) for half in (0, 1)
    ]
    return counts.groupBy("gram").agg(*sums)


def _marked(marks: Marks):
    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(marks.maybe(batch.column("key").to_numpy())))

    return run


def _model(grams: DataFrame, halves: tuple[int, ...]) -> np.ndarray | None:
    """The log-ratio of every possible gram, unseen ones by their first three symbols; None if a class is missing."""
    grams = grams.select("gram", *(sum(F.col(f"{name}{half}") for half in halves).alias(name) for name in CLASSES)).where("ordinary + toxic > 0")
    ratios = log_ratios(grams).select(F.col("gram").cast("int"), *(F.col(name).cast("float") for name in ("ratio", "context_ratio")), *CLASSES)
    found = ratios.toArrow()  # at most one row for each possible gram
    if not all(pc.any(pc.greater(found.column(name), 0)).as_py() for name in CLASSES):
        return None
    gram, ratio, unseen = (found.column(name).to_numpy() for name in ("gram", "ratio", "context_ratio"))
    contexts = np.zeros(1 << 3 * BITS, np.float16)
    contexts[gram >> BITS] = unseen
    model = np.repeat(contexts, 1 << BITS)
    model[gram] = ratio
    return model


def log_ratios(grams: DataFrame) -> DataFrame:
    """Adds the log-ratios of the two models to ``grams (gram, ordinary, toxic)``.

    ``ratio`` is that of the gram; ``context_ratio`` is that of any unseen gram
    after the same three symbols.
    """
    context, shorter = F.shiftright("gram", BITS), F.col("gram").bitwiseAND((1 << 3 * BITS) - 1)
    # the two middle symbols are part of every group below, so one exchange serves all
    grams = grams.withColumns({"context": context, "shorter": shorter, "middle": F.shiftright(shorter, BITS)}).repartition("middle")
    after, before, around = (Window.partitionBy(*by) for by in (("middle", "context"), ("middle", "shorter"), ("middle",)))
    # shared back-off: in how many contexts the last symbols occur
    grams = grams.withColumn("shared", F.count("*").over(before) / F.count("*").over(around))
    for name in CLASSES:
        seen, kinds = F.sum(name).over(after), F.sum((F.col(name) > 0).cast("int")).over(after)
        grams = grams.withColumns({f"{name}_seen": seen, f"{name}_kinds": kinds})
    chances, weights = [], []
    for name in CLASSES:
        seen = F.greatest(F.col(f"{name}_seen"), F.lit(1))
        weights.append(F.when(F.col(f"{name}_seen") > 0, DISCOUNT * F.col(f"{name}_kinds") / seen).otherwise(1.0))
        chances.append(F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) / seen + weights[-1] * F.col("shared"))
    return grams.select(
        "gram", *CLASSES,
        F.log(chances[1] / chances[0]).alias("ratio"), F.log(weights[1] / weights[0]).alias("context_ratio"),
    )


def _grams(text: np.ndarray) -> np.ndarray:
    """Four consecutive symbols as one number, for each byte of a text and those before it."""
    b = np.concatenate([np.zeros(3, np.uint32), SYMBOLS[text]])
    return b[:-3] << 3 * BITS | b[1:-2] << 2 * BITS | b[2:-1] << BITS | b[3:]


def _count(batches):
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        kinds = batch.column("half").to_numpy() * 2 + batch.column("toxic").to_numpy()
        for kind in np.unique(kinds):
            parts = [np.unique(_grams(data[bounds[i] : bounds[i + 1]]), return_counts=True) for i in np.flatnonzero(kinds == kind)]
            grams, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            n = np.bincount(at, np.concatenate([p[1] for p in parts]), len(grams)).astype(np.int64)
            half, toxic = (pa.array(np.full(len(n), k, np.int32)) for k in divmod(kind, 2))
            yield pa.RecordBatch.from_pydict({"half": half, "toxic": toxic, "gram": grams.astype(np.int64), "n": n})


def highest_ratio(text: np.ndarray, model: np.ndarray) -> float:
    """The highest mean log-ratio of any passage of a text."""
    best = 0.0
    for at in range(0, len(text), SPAN_BYTES):
        ratios = model[_grams(text[max(0, at - PASSAGE) : at + SPAN_BYTES])]
        sums = np.concatenate([[0], np.cumsum(ratios, dtype=np.float64)])
        width = min(PASSAGE, len(ratios))
        best = max(best, float((sums[width:] - sums[:-width]).max()) / max(width, PASSAGE // 2))
    return best


def logistic(ratio: np.ndarray, length: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Weights of ratio, length and offset in a logistic curve, by Newton's method; both classes weigh the same.

    Length never speaks for toxicity: where it would, it gets no weight.
    """
    if len(np.unique(y)) < 2:
        return 1.0, 0.0, 0.0
    weight = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum())
    beta = np.zeros(3)
    for used in (np.ones(3), np.array([1, 0, 1])):
        features, beta = np.stack([ratio, length, np.ones(len(y))], 1) * used, np.zeros(3)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
            slope = features.T @ (weight * (y - p)) - 1e-4 * beta
            beta += np.linalg.solve((features * (weight * p * (1 - p))[:, None]).T @ features + 1e-4 * np.eye(3), slope)
        if beta[1] <= 0:
            break
    return tuple(beta.tolist())


def with_longer(ratio: np.ndarray, length: np.ndarray, toxic: np.ndarray, doublings: int = 5) -> tuple[np.ndarray, ...]:
    """Adds what longer texts would give: ordinary texts joined by twos, fours and so on, and toxic ones between them."""
    clean, bad = np.flatnonzero(toxic == 0), np.flatnonzero(toxic == 1)
    out = [(ratio, length, toxic)]
    for size in 2 ** np.arange(1, doublings + 1):
        if len(clean) < size:
            break
        own = clean[: len(clean) // size * size].reshape(-1, size)
        most, long = ratio[own].max(1), np.log(np.exp(length[own]).sum(1))
        around = np.arange(len(bad)) % len(own)
        out.append((most, long, np.zeros(len(own))))
        out.append((np.maximum(most[around], ratio[bad]), np.logaddexp(long[around], length[bad]), np.ones(len(bad))))
    return tuple(np.concatenate(column) for column in zip(*out, strict=True))


def _lengths(column: pa.Array) -> np.ndarray:
    """The logarithm of each text's number of passages."""
    _, bounds = text_bytes(column)
    return np.log(np.maximum(np.diff(bounds) / PASSAGE, 1))


def _ratios(column: pa.Array, models: list[np.ndarray]) -> np.ndarray:
    """Each text's highest ratio under its model."""
    data, bounds = text_bytes(column)
    return np.array([highest_ratio(data[a:b], m) for a, b, m in zip(bounds[:-1], bounds[1:], models, strict=True)], float)


def _held_out(halves: list[np.ndarray]):
    def run(batches):
        for batch in batches:
            ratios = _ratios(batch.column("text"), [halves[half] for half in batch.column("half").to_pylist()])
            columns = [batch.column("toxic"), pa.array(ratios), pa.array(_lengths(batch.column("text")))]
            yield pa.RecordBatch.from_arrays(columns, ["toxic", "ratio", "length"])

    return run


def _score(model: np.ndarray | None, slope: tuple[float, float, float] | None):
    def run(batches):
        for batch in batches:
            scores = np.zeros(len(batch))
            if model is not None:
                ratios = _ratios(batch.column("text"), [model] * len(batch))
                sums = slope[0] * ratios + slope[1] * _lengths(batch.column("text")) + slope[2]
                scores = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "__score"])

    return run
