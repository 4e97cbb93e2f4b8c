"""Analytical jobs: sketches, heavy hitters, sample families, likely
double submissions and checklist role suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaflow import schemas as S
from taxaflow.functions import attributes as A
from taxaflow.operators import graph as GR
from taxaflow.operators import similarity as SIM
from taxaflow.plans.common import load, readable, specimens
from taxaflow.sources import tables as TB


def approx_distinct_samples_per_species(spark: SparkSession, root: str, log2_registers: int = 14) -> DataFrame:
    """Estimated distinct accessions per taxon.  The sketch keeps the hashes
    themselves while they are few, so small counts are nearly exact, and has
    a relative standard error below 1% beyond."""
    bs = load(spark, root, TB.SAMPLE_REGISTRY, "taxId", "accession").filter(F.col("taxId").isNotNull())
    return (bs.groupBy(F.col("taxId").alias("tax_id"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("accession", log2_registers)).cast("double")
                 .alias("approx_samples")))


def approx_top_localities(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Localities holding at least ``share`` of the specimens with a locality.

    Counts are computed with a partially aggregated group-by, which is as
    cheap as a sketch here and exact, so every reported count is within any
    error bound and no heavy hitter is missed.
    """
    sp = specimens(spark, root, "first_locality", with_taxon=False).filter(
        F.col("first_locality").isNotNull())
    counts = sp.groupBy(F.col("first_locality").alias("locality")).agg(
        F.count(F.lit(1)).alias("approx_specimens"))
    total = counts.agg(F.sum("approx_specimens")).scalar()
    return counts.filter(F.col("approx_specimens") >= F.lit(share) * total)


def provenance_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected sample families through derived-from and symbiont-of links."""
    links = F.concat(F.coalesce(A.all_texts(S.DERIVED_FROM_KEY), F.array().cast("array<string>")),
                     F.coalesce(A.all_texts(S.SYMBIONT_OF_KEY), F.array().cast("array<string>")))
    samples = readable(spark, root, extra={"links": links})
    vertices = samples.select(F.col("accession").alias("vertex"))
    edges = (samples.select(F.col("accession").alias("src"), F.explode("links").alias("dst"))
             .join(vertices.withColumnRenamed("vertex", "dst"), "dst"))
    labels = GR.connected_components(vertices, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("vertex").alias("accession"), F.col("label").alias("component_id"), "component_size")


def near_duplicate_specimens(spark: SparkSession, root: str, threshold: float = 0.9) -> DataFrame:
    """Specimen pairs whose (attribute, first text) sets have Jaccard >= 0.9."""
    feats = F.transform(
        F.filter(F.map_entries(F.col("characteristics")), lambda e: e.getField("key") != S.CHECKLIST_KEY),
        lambda e: F.concat_ws("\u0001", e.getField("key"),
                              F.coalesce(F.get(e.getField("value"), 0).getField("text"), F.lit("\u0002"))))
    samples = readable(spark, root, "role", extra={"tokens": feats})
    sets = samples.filter(F.col("role") == S.SPECIMEN).select(F.col("accession").alias("id"), "tokens")
    return SIM.jaccard_pairs(sets, threshold).select(
        F.col("id_a").alias("accession_a"), F.col("id_b").alias("accession_b"), "jaccard")


def checklist_role_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Suggested roles for held-out samples (accession ending in 0) and for
    samples with an unknown or missing checklist."""
    from taxaflow.operators import imputation as IM

    samples = readable(spark, root, "role", extra={"tokens": IM.feature_tokens()})
    return IM.suggest_roles(samples, F.col("accession").endswith("0"))
