"""Finds secrets in texts: known patterns, and strings that pass tests of randomness.

The tests are a chi-squared test for even use of the alphabet, a runs test and
a test of serial correlation, each for the encoding that the string's
characters suggest.  Ordinary words use letters unevenly, and the longer a
string, the surer this shows; the share of ordinary strings among the distinct
ones reported is held under a limit within each range of lengths.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapdelta.llm.tables import stored

#: kind: pattern, group that must be long enough, its least length
PATTERNS = {
    "assign": (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "random": (r"[A-Za-z0-9+/_-]{20,}", 0, 20),
}
KINDS = list(PATTERNS)

#: encodings by the characters they use, the narrowest first: their letters, and
#: the chance that two letters of ordinary text written with them are equal
ALPHABETS = {
    "[0-9a-f]+": ("0123456789abcdef", 0.26),
    "[0-9A-F]+": ("0123456789ABCDEF", 0.26),
    "[A-Z2-7]+": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.06),
    ".+": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_", 0.06),
}
#: steps of the logarithm of a p-value when the limit is set
STEPS = 20


def find_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """All spans of secrets, for every row of ``docs (doc_id, text)``.

    Returns ``doc_id`` and ``spans``, an array of ``start, kind_no, kind, end``
    in that order, in characters, ``end`` exclusive.  Spans of one kind never
    overlap, those of two kinds may.  ``random`` spans passed the tests of
    randomness; ``false_share`` limits the ordinary ones among their distinct
    strings.  A null or empty text has no spans; repeated rows each get theirs.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = rows.select("*", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, (p, _, _) in PATTERNS.items()))
    matches = F.concat(*(_matches(kind) for kind in KINDS))
    rows = stored(found.select("row", "doc_id", matches.alias("matches")), "secret-matches")
    upto = F.sum(F.col("skipped") + F.length("match")).over(Window.partitionBy("row", "kind_no").orderBy("n"))
    spans = (
        rows.select("row", F.inline("matches"))
        .withColumn("end", upto)
        .where("tested_length >= least_length")
        .select("row", (F.col("end") - F.length("match")).alias("start"), "kind_no", "end", "match")
    )
    listed = spans.where(F.col("kind_no") != KINDS.index("random")).select("row", "start", "kind_no", "end")
    random = _random(spans.where(F.col("kind_no") == KINDS.index("random")), false_share).select("row", "start", "kind_no", "end")
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind_no") + 1)
    by_row = (
        listed.union(random)
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "kind_no", kind.alias("kind"), "end"))).alias("spans"))
    )
    none = F.array().cast("array<struct<start: long, kind_no: int, kind: string, end: long>>")
    return rows.select("row", "doc_id").join(by_row, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, with commas between them."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _matches(kind: str) -> Column:
    """Matches of one kind with the number of characters before each since the last one."""
    pattern, group, least = PATTERNS[kind]
    between = F.transform(F.split("text", pattern, -1), lambda s: F.length(s))
    tested = F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) if group else F.col(kind)
    rows = F.transform(
        F.arrays_zip(F.col(kind).alias("match"), tested.alias("tested"), F.slice(between, F.lit(1), F.size(kind)).alias("skipped")),
        lambda m, n: F.struct(
            F.lit(KINDS.index(kind)).alias("kind_no"), n.alias("n"), m["match"].alias("match"), m["skipped"].alias("skipped"),
            F.length(m["tested"]).alias("tested_length"), F.lit(least).alias("least_length"),
        ),
    )
    return F.when(F.size(kind) > 0, rows).otherwise(F.array().cast(
        "array<struct<kind_no: int, n: int, match: string, skipped: int, tested_length: int, least_length: int>>"
    ))


def _random(spans: DataFrame, false_share: float) -> DataFrame:
    """The spans whose strings look drawn at random from their encoding."""
    tested = randomness(spans.select("match").distinct()).where("runs_z < 3.3 AND serial_z < 3.3")
    step = F.least(F.floor(-F.log10(F.greatest("p_text", F.lit(1e-30))) * STEPS), F.lit(30 * STEPS)).cast("int")
    lengths = F.floor(F.log2(F.length("match"))).cast("int")
    # each string is tested and counted once, however often it occurs
    tested = stored(tested.select("match", lengths.alias("lengths"), step.alias("step")), "tested-strings")
    # at most 600 steps for each power of two of the length
    counts = tested.groupBy("lengths", "step").agg(F.count("*").alias("n"))
    most_first = Window.partitionBy("lengths").orderBy(F.desc("step"))
    ranked = counts.withColumn("as_sure", F.sum("n").over(most_first)).withColumn("tests", F.sum("n").over(Window.partitionBy("lengths")))
    false_ones = F.col("tests") * F.pow(F.lit(10.0), -F.col("step") / STEPS)
    limits = ranked.where(false_ones <= false_share * F.col("as_sure")).groupBy("lengths").agg(F.min("step").alias("limit"))
    accepted = tested.join(F.broadcast(limits), "lengths").where("step >= limit").select("match")
    return spans.join(accepted, "match")


def randomness(strings: DataFrame) -> DataFrame:
    """Test results of each string ``match``: ``p_text, runs_z, serial_z``.

    ``p_text`` is the chance that ordinary text spreads over its alphabet as
    evenly; the other two are how many deviations the number of runs and the
    serial correlation lie from those of random characters.
    """
    fits = [(F.col("match").rlike(f"^{chars}$"), *of) for chars, of in ALPHABETS.items()]
    encoding = F.coalesce(*(F.when(fit, F.struct(F.lit(letters).alias("letters"), F.lit(chance).alias("equal"))) for fit, letters, chance in fits))
    length = F.length("match")
    # how often each letter occurs: by how much a string shrinks without it
    counts = [(length - F.length(F.replace("match", F.lit(letter), F.lit("")))).cast("double") for letter in ALPHABETS[".+"][0]]
    s = strings.select("match", encoding.alias("encoding"), length.cast("double").alias("n"), sum(c * c for c in counts).alias("squares"))
    s = s.withColumn("order", _once(F.struct("match", "encoding"), _order)).select(
        "match", "n", "order.*", F.length("encoding.letters").alias("k"), "encoding.equal", "squares")
    # even use: chi is about k - 1; ordinary text adds to it with every character
    chi = F.col("k") / F.col("n") * F.col("squares") - F.col("n")
    more = (F.col("n") - 1) * (F.col("k") * F.col("equal") - 1)
    z = (chi - (F.col("k") - 1) - more) / F.sqrt(2 * (F.col("k") - 1) + 4 * F.greatest(more, F.lit(0.0)))
    pairs = 2 * F.col("above") * (F.col("n") - F.col("above"))
    runs = pairs / F.col("n")
    spread = F.sqrt(F.greatest(pairs * (pairs - F.col("n")) / (F.col("n") * F.col("n") * (F.col("n") - 1)), F.lit(1e-9)))
    # sums over neighbours and over all, both taken from the mean
    mean = F.col("total") / F.col("n")
    product = F.col("products") - mean * (2 * F.col("total") - F.col("first") - F.col("last")) + (F.col("n") - 1) * mean * mean
    variance = F.col("own_squares") - F.col("n") * mean * mean
    serial = F.try_divide(product, F.when(variance > 1e-6, variance)) * F.sqrt("n") + 1 / F.sqrt("n")
    return s.select(
        "match", F.when(F.col("match").rlike("[A-Za-z]"), _normal(z)).otherwise(1.0).alias("p_text"),
        F.abs((F.col("turns") - runs) / spread).alias("runs_z"), F.coalesce(F.abs(serial), F.lit(99.0)).alias("serial_z"),
    )


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often a lambda inside uses it."""
    return F.transform(F.array(value), then)[0]


def _order(string: Column) -> Column:
    """Sums over the places that a string's characters have in its alphabet, and how often they cross their mean."""
    characters = F.slice(F.split(string["match"], ""), F.lit(1), F.length(string["match"]))
    places = F.transform(characters, lambda c: F.instr(string["encoding"]["letters"], c).cast("double"))
    return _once(places, lambda p: _once(_sums(p), lambda s: _crossings(p, s)))


def _sums(places: Column) -> Column:
    names = ("last", "total", "own_squares", "products")
    return F.aggregate(
        places, F.struct(*(F.lit(0.0).alias(name) for name in names)),
        lambda s, x: F.struct(
            x.alias("last"), (s["total"] + x).alias("total"), (s["own_squares"] + x * x).alias("own_squares"), (s["products"] + s["last"] * x).alias("products")
        ),
    )


def _crossings(places: Column, sums: Column) -> Column:
    counted = _once(sums["total"] / F.size(places), lambda mean: F.aggregate(
        places, F.struct((places[0] > mean).alias("was_above"), F.lit(0.0).alias("turns"), F.lit(0.0).alias("above")),
        lambda s, x: F.struct(
            (x > mean).alias("was_above"), (s["turns"] + F.when((x > mean) != s["was_above"], 1.0).otherwise(0.0)).alias("turns"),
            (s["above"] + F.when(x > mean, 1.0).otherwise(0.0)).alias("above"),
        ),
    ))
    return _once(counted, lambda c: F.struct(
        places[0].alias("first"), *(sums[name].alias(name) for name in ("last", "total", "own_squares", "products")),
        c["turns"].alias("turns"), c["above"].alias("above"),
    ))


def _normal(z: Column) -> Column:
    """The standard normal distribution function, to about three digits."""
    z = F.greatest(F.least(z, F.lit(8.0)), F.lit(-8.0))
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z * z * z))
