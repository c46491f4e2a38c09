"""Allows or blocks URLs by rules, and by a classifier where no rule fits."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapdelta.llm.tables import stored

#: (verdict, rule); a rule is a host, with all hosts below it, and the start of a path
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], labelled: DataFrame, buckets: int = 4096) -> DataFrame:
    """Adds ``host, path, rule, verdict`` to every row of ``pages (url)``.

    The longest fitting rule decides.  Where none fits, a logistic regression on
    hashed character n-grams of host and path does; it is trained on the small
    table ``labelled (url, verdict)``, and allows everything if that table lacks
    one of the verdicts.  A null url, or one without ``://``, has an empty host
    and path, and no rule fits it.
    """
    pages = pages.withColumns(url_parts()).withColumn("rule", fitting_rule(rules))
    train = labelled.where("verdict IN ('allow', 'block')").withColumns(url_parts())
    train = train.select(_grams().alias("__grams"), (F.col("verdict") == "block").cast("double").alias("label"))
    train = stored(train, "url-verdicts")  # read by every step of the training
    guess = F.lit("allow")
    if train.select("label").distinct().count() == 2:
        hashing = HashingTF(numFeatures=buckets, binary=True, inputCol="__grams", outputCol="__features")
        model = LogisticRegression(
            featuresCol="__features", regParam=0.01, maxIter=50, predictionCol="__block", probabilityCol="__chance", rawPredictionCol="__margin"
        ).fit(hashing.transform(train))
        pages = model.transform(hashing.transform(pages.withColumn("__grams", _grams())))
        guess = F.when(F.col("__block") == 1, "block").otherwise("allow")
    known = F.create_map(*(F.lit(x) for verdict, rule in rules for x in (rule, verdict))) if rules else F.lit(None)
    verdict = F.when(F.col("rule").isNotNull(), known[F.col("rule")]).otherwise(guess) if rules else guess
    return pages.withColumn("verdict", verdict).drop("__grams", "__features", "__block", "__chance", "__margin")


def decided_urls(pages: DataFrame, rules: list[tuple[str, str]], most: int = 2000) -> DataFrame:
    """A small labelled table: for each verdict up to ``most`` distinct URLs that rules decide, chosen by hash."""
    known = F.create_map(*(F.lit(x) for verdict, rule in rules for x in (rule, verdict)))
    decided = pages.select("url").withColumns(url_parts()).withColumn("rule", fitting_rule(rules)).where("rule IS NOT NULL")
    decided = decided.select("url", known[F.col("rule")].alias("verdict")).distinct()
    allowed, blocked = (decided.where(F.col("verdict") == v).orderBy(F.xxhash64("url")).limit(most) for v in ("allow", "block"))
    return allowed.union(blocked)


def url_parts() -> dict[str, Column]:
    """Host (A-Z as lower case) and path of ``url``."""
    rest = F.when(F.col("url").contains("://"), F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return {"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)}


def fitting_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null."""
    fits = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        own = (F.col("host") == host) | F.col("host").endswith("." + host)
        fits = F.when(own & F.col("path").startswith(slash + path), rule).otherwise(fits)
    return fits


def _grams() -> Column:
    """Character n-grams of host and path, marked by where they come from."""
    return F.concat(*(_ngrams(part, n) for part in ("host", "path") for n in (3, 5)))


def _ngrams(part: str, n: int) -> Column:
    text = F.concat(F.lit("^"), F.col(part), F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(part[0]), F.substring(text, i, F.lit(n))))
