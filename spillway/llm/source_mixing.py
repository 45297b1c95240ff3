"""Sampling documents so that their tokens meet target shares of source, language and topic at once.

Tokens are added up per combination of the categories. Iterative proportional
fitting then scales that table along one category after the other until all
margins fit, and each combination's factor becomes its documents' sampling
probability. A small table is fitted on the driver, a large one where it lies.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Combinations of categories that the driver fits and broadcasts; more are fitted and joined as a table.
MAX_CELLS = 200_000


def tempered(shares: dict[str, float], exponent: float) -> dict[str, float]:
    """Target shares that move towards equal ones as ``exponent`` falls from 1 to 0."""
    powers = {k: v**exponent for k, v in shares.items() if v > 0}
    total = sum(powers.values())
    return {k: v / total for k, v in powers.items()}


def rake(tokens: np.ndarray, codes: list[np.ndarray], targets: list[np.ndarray], rounds: int = 1000, tolerance: float = 1e-9) -> np.ndarray:
    """A factor per cell that takes ``tokens`` to the target shares of every category.

    ``codes`` has each cell's category by dimension. If no factors meet all
    targets at once, those of the last round are returned.
    """
    factors = np.ones(len(tokens))
    for _ in range(rounds):
        worst = 0.0
        for code, target in zip(codes, targets):
            now = np.bincount(code, tokens * factors, len(target))
            change = np.divide(target * tokens.sum(), now, out=np.ones(len(target)), where=now > 0)
            worst = max(worst, np.abs(change - 1).max(initial=0))
            factors *= change[code]
        if worst < tolerance:
            break
    return factors


def _label(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _rake_table(cells: DataFrame, categories: list[str], aims: DataFrame, rounds: int = 100, tolerance: float = 1e-6) -> DataFrame:
    """:func:`rake` for a table of any size: ``cells`` with ``weight``, by one grouped sum per category and round.

    ``aims`` has the tokens wanted of each label: category, label, aim. Only sums
    by label are joined, never cells with cells.
    """
    cells = cells.withColumn("weight", F.lit(1.0))
    for _ in range(rounds):
        worst = F.lit(0.0)
        for c in categories:
            now = cells.groupBy(c).agg(F.sum(F.col("tokens") * F.col("weight")).alias("now"))
            change = now.join(aims.where(F.col("category") == c).select(F.col("label").alias(c), "aim"), c, "left")
            change = change.select(c, F.when(F.col("now") > 0, F.coalesce("aim", F.lit(0.0)) / F.col("now")).otherwise(1.0).alias(f"change_{c}"))
            cells = cells.join(change, c).withColumn("weight", F.col("weight") * F.col(f"change_{c}"))
            worst = F.greatest(worst, F.abs(F.col(f"change_{c}") - 1))
        cells = cells.withColumn("worst", worst).select(*categories, "tokens", "weight", "worst").checkpoint()
        if cells.agg(F.max("worst")).first()[0] < tolerance:
            break
        cells = cells.drop("worst")
    return cells.select(*categories, "tokens", "weight")


def _aims(cells: DataFrame, c: str, exponent: float, wanted: dict[str, float] | None) -> DataFrame:
    """Tokens wanted of each label of a category that has tokens: category, label, aim."""
    spark, own = cells.sparkSession, cells.groupBy(F.col(c).alias("label")).agg(F.sum("tokens").alias("tokens"))
    if wanted is None:
        own = own.withColumn("share", F.pow("tokens", F.lit(exponent)))
    else:
        shares = spark.createDataFrame(pd.DataFrame({"label": list(wanted), "share": [float(v) for v in wanted.values()]}), "label string, share double")
        own = own.join(shares, "label", "left").fillna(0.0, ["share"])
    tokens, shares = own.agg(F.sum("tokens"), F.sum("share")).first()
    return own.select(F.lit(c).alias("category"), "label", (F.col("share") * (tokens / max(shares, 1e-300))).alias("aim"))


def calibrate(docs: DataFrame, categories: list[str], tokens: str, exponent: float = 0.9, targets: dict[str, dict[str, float]] | None = None, on_driver: int = MAX_CELLS) -> DataFrame:
    """One row per combination of the categories: their labels, weight and probability.

    ``weight`` takes the combination's tokens to the targets; probabilities are
    the weights over the largest one, so that expected shares are exact.
    ``targets`` has shares by label; a category without them aims at its own
    shares, tempered by ``exponent``. Null and the empty string are one label.
    More than ``on_driver`` combinations are fitted by Spark, with the same result.
    """
    cells = docs.groupBy(*[_label(c).alias(c) for c in categories]).agg(F.sum(tokens).cast("double").alias("tokens")).where("tokens > 0")
    rows = cells.limit(on_driver + 1).toPandas()
    if len(rows) > on_driver:
        cells = cells.checkpoint()
        aims = [_aims(cells, c, exponent, (targets or {}).get(c)) for c in categories]
        fitted = _rake_table(cells, categories, reduce(DataFrame.union, aims).checkpoint())
        most = fitted.agg(F.max("weight")).first()[0]
        return fitted.select(*categories, "weight", (F.col("weight") / most).alias("probability"))
    size, codes, wanted = rows["tokens"].to_numpy(float), [], []
    for c in categories:
        shares = rows.groupby(c)["tokens"].sum() / max(size.sum(), 1)
        aim = (targets or {}).get(c) or tempered(shares.to_dict(), exponent)
        codes.append(shares.index.get_indexer(rows[c]))
        target = np.array([aim.get(label, 0.0) for label in shares.index])
        wanted.append(target / max(target.sum(), 1e-300))
    weight = rake(size, codes, wanted)
    rows = rows[categories].assign(weight=weight, probability=weight / max(weight.max(initial=0), 1e-300))
    schema = ", ".join([*(f"`{c}` string" for c in categories), "weight double", "probability double"])
    return docs.sparkSession.createDataFrame(rows.values.tolist(), schema)


def sample(docs: DataFrame, cells: DataFrame, categories: list[str], doc_id: str = "doc_id", seed: int = 0) -> DataFrame:
    """``docs`` with weight, probability and sampled, which replace columns of these names.

    The draw depends on the id and ``seed`` alone, so repeated runs choose the
    same documents and rows of one id share their fate; a row without id is drawn
    by all that it holds. Combinations without tokens are never sampled.
    """
    added = ["weight", "probability", "sampled"]
    drawn = F.when(F.col(doc_id).isNotNull(), F.xxhash64(F.lit(seed), F.col(doc_id))).otherwise(F.xxhash64(F.lit(seed), F.to_json(F.struct("*"))))
    draw = F.pmod(drawn, F.lit(1 << 52)) / F.lit(float(1 << 52))
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns if c not in added]).alias("row"), F.struct(*[_label(c).alias(c) for c in categories]).alias("cell"), draw.alias("draw"))
    known = cells.select(F.struct(*categories).alias("cell"), *added[:2])
    if known.limit(MAX_CELLS + 1).count() <= MAX_CELLS:
        known = F.broadcast(known)
    joined = rows.join(known, "cell", "left")
    weight, probability = (F.coalesce(c, F.lit(0.0)) for c in added[:2])
    return joined.select("row.*", weight.alias("weight"), probability.alias("probability"), (F.col("draw") < probability).alias("sampled"))
