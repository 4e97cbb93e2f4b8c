"""Suggest a sample role from its attributes (checklist imputation).

A multinomial logistic regression learns the role (specimen, symbiont,
metagenome) of correctly classified samples from hashed sparse features:
the attribute names a sample fills in, the words of its organism name, its
relationship types and its taxon.  The checklist and ``symbiont``
attributes themselves are never used, since they define the label.
Training is distributed (Spark ML); the model itself is small.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaflow import schemas as S

HIDDEN_KEYS = (S.CHECKLIST_KEY, S.SYMBIONT_KEY)


def feature_tokens() -> Column:
    """Sparse tokens describing a registry row (before version reduction)."""
    keys = F.filter(F.map_keys(F.col("characteristics")), lambda k: ~k.isin(*HIDDEN_KEYS))
    organism = F.lower(F.coalesce(F.get(F.try_element_at(F.col("characteristics"), F.lit(S.ORGANISM_KEY)), 0)
                                  .getField("text"), F.lit("")))
    words = F.filter(F.split(organism, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    rel_types = F.coalesce(F.transform(F.col("relationships"), lambda r: r.getField("type")),
                           F.array().cast("array<string>"))
    return F.concat(
        F.transform(keys, lambda k: F.concat(F.lit("key:"), k)),
        F.transform(words, lambda w: F.concat(F.lit("word:"), w)),
        F.transform(rel_types, lambda t: F.concat(F.lit("rel:"), F.coalesce(t, F.lit("")))),
        F.array(F.concat(F.lit("tax:"), F.coalesce(F.col("taxId").cast("string"), F.lit("none")))))


def suggest_roles(samples: DataFrame, holdout: Column, num_features: int = 1 << 14,
                  max_iter: int = 30) -> DataFrame:
    """Train on labelled samples outside ``holdout``; score held-out and
    unlabelled samples.

    ``samples``: ``accession, role, tokens`` (role ``error`` = unlabelled).
    Returns ``accession, split, predicted_role, true_role, score``.
    """
    labelled = samples.filter(F.col("role") != S.ERROR)
    train = labelled.filter(~holdout)
    scored = samples.filter((F.col("role") == S.ERROR) | holdout)
    indexer = StringIndexer(inputCol="role", outputCol="label")
    hashing = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True)
    lr = LogisticRegression(family="multinomial", maxIter=max_iter, regParam=1e-3)
    model = Pipeline(stages=[indexer, hashing, lr]).fit(train)
    roles = model.stages[0].labels
    decoded = IndexToString(inputCol="prediction", outputCol="predicted_role", labels=roles)
    out = decoded.transform(model.transform(scored))
    return out.select(
        "accession",
        F.when(F.col("role") == S.ERROR, F.lit("unlabelled")).otherwise(F.lit("holdout")).alias("split"),
        "predicted_role",
        F.when(F.col("role") != S.ERROR, F.col("role")).alias("true_role"),
        F.array_max(vector_to_array("probability")).alias("score"))


def holdout_accuracy(suggestions: DataFrame) -> float:
    """Share of held-out samples whose suggested role is their true role."""
    row = (suggestions.filter(F.col("split") == "holdout")
           .agg(F.avg((F.col("predicted_role") == F.col("true_role")).cast("double")).alias("acc"))
           .first())
    return float(row["acc"]) if row and row["acc"] is not None else float("nan")
