"""Analysis links: portal species → assemblies → study → analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaflow import schemas as S
from taxaflow.plans.archive import assembly_study_refs
from taxaflow.plans.common import load
from taxaflow.sources import tables as TB


def assembly_analysis_links(portal_species: DataFrame, assembly_xml: DataFrame,
                            analyses: DataFrame) -> DataFrame:
    """One row per (organism, kind, position, analysis); an assembly with no
    study or no analyses gives one row with a null analysis."""
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"),
                               F.coalesce(F.col(k), F.array().cast(S.ASSEMBLY_REF_LIST)).alias("refs"))
                      for k in S.ASSEMBLY_KINDS])
    refs = (portal_species.select("organism", F.explode(kinds).alias("k"))
            .select("organism", "k.kind", F.posexplode("k.refs").alias("position", "ref"))
            .select(F.col("organism").alias("organism_name"), "kind",
                    F.col("position").cast("int").alias("position"),
                    F.col("ref.accession").alias("assembly_accession")))
    studies = assembly_study_refs(assembly_xml).select(
        F.col("accession").alias("assembly_accession"), "study_accession")
    study_analyses = analyses.select("study_accession", "analysis_accession").distinct()
    return (refs.join(studies, "assembly_accession", "left")
            .join(study_analyses, "study_accession", "left")
            .select("organism_name", "kind", "position", "assembly_accession", "analysis_accession"))


def analysis_links_export(spark: SparkSession, root: str) -> DataFrame:
    """Each portal species' assemblies linked to their study's analyses."""
    return assembly_analysis_links(
        load(spark, root, TB.PORTAL_SPECIES), load(spark, root, TB.ASSEMBLY_XML),
        load(spark, root, TB.ANALYSES))


def analysis_link_documents(links: DataFrame, last_only: bool = False) -> DataFrame:
    """One document per organism: ``organism_name`` and, per kind, a list of
    ``{assembly: [analyses]}`` ([] for an empty kind).  ``last_only`` keeps
    only the last assembly of each kind.  Assemblies without an accession are
    left out."""
    per_assembly = (links.filter(F.col("assembly_accession").isNotNull()).groupBy("organism_name", "kind", "position", "assembly_accession")
                    .agg(F.sort_array(F.collect_list("analysis_accession")).alias("analyses")))
    if last_only:
        last = per_assembly.groupBy("organism_name", "kind").agg(F.max("position").alias("position"))
        per_assembly = per_assembly.join(last, ["organism_name", "kind", "position"])
    per_kind = (per_assembly.groupBy("organism_name", "kind")
                .agg(F.transform(F.array_sort(F.collect_list(F.struct("position", "assembly_accession",
                                                                      "analyses"))),
                                 lambda e: F.create_map(e["assembly_accession"], e["analyses"])).alias("items")))
    docs = per_kind.groupBy("organism_name").agg(F.map_from_entries(F.collect_list(F.struct("kind", "items")))
                                                .alias("m"))
    empty = F.array().cast("array<map<string,array<string>>>")
    return docs.select("organism_name",
                       *[F.coalesce(F.col("m")[k], empty).alias(k) for k in S.ASSEMBLY_KINDS])


def write_analysis_links(spark: SparkSession, root: str, out_path: str, last_only: bool = False) -> None:
    """Write one JSON line per portal organism (replacing the output)."""
    species = load(spark, root, TB.PORTAL_SPECIES)
    links = analysis_links_export(spark, root)
    docs = analysis_link_documents(links, last_only)
    everyone = species.select(F.col("organism").alias("organism_name")).join(docs, "organism_name", "left")
    empty = F.array().cast("array<map<string,array<string>>>")
    (everyone.select("organism_name", *[F.coalesce(k, empty).alias(k) for k in S.ASSEMBLY_KINDS])
     .write.mode("overwrite").json(out_path))
