"""Exact set-similarity self-join (Jaccard) by prefix filtering.

Tokens are ordered globally from rarest to most common.  Two sets with
Jaccard similarity at least ``t`` must share a token among the first
``|x| - ceil(t * |x|) + 1`` tokens of each, so candidates come from an
equi-join on prefix tokens (plus a length filter) instead of comparing all
pairs.  Every candidate is then verified with its exact similarity, so the
result has no false pairs and misses no true pair.  Prefixes hold the
rarest tokens, which keeps the join groups small; copies of one record
still meet, as they must, since each such pair is part of the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def jaccard_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``id_a < id_b`` with Jaccard >= threshold, from
    ``sets(id, tokens)``; returns ``id_a, id_b, jaccard``."""
    clean = sets.select("id", F.array_distinct("tokens").alias("tokens")).withColumn("n", F.size("tokens"))
    exploded = clean.select("id", "n", F.explode("tokens").alias("token"))
    freq = exploded.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    ranked = exploded.join(freq, "token").withColumn(
        "pos", F.row_number().over(Window.partitionBy("id").orderBy("df", "token")))
    t = float(threshold)
    prefix_len = F.col("n") - F.ceil(F.col("n") * F.lit(t - 1e-12)) + 1
    prefixes = ranked.filter(F.col("pos") <= prefix_len).select("id", "n", "token")
    a, b = prefixes.alias("a"), prefixes.alias("b")
    candidates = (a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.id") < F.col("b.id"))
                         & (F.col("b.n") >= F.col("a.n") * F.lit(t - 1e-12))
                         & (F.col("a.n") >= F.col("b.n") * F.lit(t - 1e-12)))
                  .select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")).distinct())
    left = clean.select(F.col("id").alias("id_a"), F.col("tokens").alias("ta"))
    right = clean.select(F.col("id").alias("id_b"), F.col("tokens").alias("tb"))
    inter = F.size(F.array_intersect("ta", "tb"))
    union = F.size("ta") + F.size("tb") - inter
    scored = (candidates.join(left, "id_a").join(right, "id_b")
              .select("id_a", "id_b", (inter / union).alias("jaccard")))
    return scored.filter(F.col("jaccard") >= F.lit(t - 1e-12))
