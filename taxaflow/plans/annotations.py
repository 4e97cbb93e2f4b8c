"""Annotation jobs: the 17-column annotation table and its profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxaflow import schemas as S
from taxaflow.functions import gtf as G
from taxaflow.operators import annotations as AN
from taxaflow.operators import curation as CU
from taxaflow.plans.common import SQL_CURRENT, load, readable, sql_fold
from taxaflow.sources import tables as TB


def _lines(spark, root):
    return load(spark, root, TB.ANNOTATION_LINES, "accession", "record_type", "info")


def annotation_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Attribute strings widened into the 17-column annotation table."""
    return AN.widen(_lines(spark, root))


def annotation_gene_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per annotated gene: lines, transcripts, exons, biotype and name."""
    return AN.gene_summary(_lines(spark, root))


def gene_models(spark: SparkSession, root: str) -> DataFrame:
    """One nested record per gene: transcripts, exons in order, proteins."""
    return AN.gene_models(_lines(spark, root))


def annotated_assembly_species(spark: SparkSession, root: str) -> DataFrame:
    """Per annotated assembly: its genes, the sample and taxon it was made
    from, and whether the curated document of that organism lists an
    annotation already.  Assemblies without a known sample stay."""
    genes = AN.genes_by_assembly(_lines(spark, root))
    made_from = (load(spark, root, TB.ASSEMBLIES, "accession", "sample_accession").filter("sample_accession != ''")
                 .groupBy("accession").agg(F.min("sample_accession").alias("sample_accession")))
    samples = readable(spark, root, "taxId", "organism").select(
        F.col("accession").alias("sample_accession"), F.col("taxId").alias("tax_id"), "organism")
    shown = CU.annotated_organisms(load(spark, root, TB.PORTAL_OVERRIDES)).withColumn("shown", F.lit(True))
    return (genes.join(made_from, "accession", "left").join(samples, "sample_accession", "left")
            .join(shown, "organism", "left")
            .select("accession", "n_genes", "n_coding_genes", "sample_accession", "tax_id", "organism",
                    F.coalesce("shown", F.lit(False)).alias("shown_as_annotated")))


ANNOTATED_ASSEMBLY_SPECIES_SQL = f"""
WITH {SQL_CURRENT},
items AS (SELECT accession, line, generate_subscripts(parts, 1) AS place,
                 regexp_extract_all(unnest(parts), '[^ \t\n\x0b\f\r]+') AS t
          FROM (SELECT accession, row_number() OVER () AS line, string_split(info, ';') AS parts FROM annotation_lines)),
pairs AS (SELECT accession, line, t[1] AS k, arg_max(replace(t[2], '"', ''), place) AS v FROM items
          WHERE len(t) = 2 GROUP BY ALL),
wide AS (SELECT accession, line, max(v) FILTER (k = 'gene_id') AS gene, max(v) FILTER (k = 'gene_biotype') AS biotype
         FROM pairs GROUP BY ALL),
genes AS (SELECT accession, count(DISTINCT gene) AS n_genes,
                 count(DISTINCT gene) FILTER (biotype = 'protein_coding') AS n_coding_genes FROM wide GROUP BY 1),
made AS (SELECT accession, min(sample_accession) AS sample_accession FROM genome_assemblies
         WHERE sample_accession <> '' GROUP BY 1),
org AS (SELECT accession AS sample_accession, taxId AS tax_id,
               CASE WHEN characteristics['organism'] IS NOT NULL THEN {{organism}} END AS organism FROM s),
shown AS (SELECT organism FROM portal_overrides WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
          AND json_type(doc, '$.annotation') = 'ARRAY' AND json_array_length(doc, '$.annotation') > 0)
SELECT a.accession, coalesce(n_genes, 0) AS n_genes, coalesce(n_coding_genes, 0) AS n_coding_genes,
       made.sample_accession, tax_id, organism, organism IS NOT NULL AND organism IN (SELECT organism FROM shown) AS shown_as_annotated
FROM (SELECT DISTINCT accession FROM annotation_lines) a LEFT JOIN genes USING (accession)
LEFT JOIN made USING (accession) LEFT JOIN org ON org.sample_accession = made.sample_accession
""".replace("{organism}", sql_fold("organism"))


def annotation_biotype_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct genes of each biotype per assembly."""
    genes = AN.gene_summary(_lines(spark, root))
    return (genes.groupBy("accession", "gene_biotype")
            .agg(F.count(F.lit(1)).alias("n_genes")))


def annotation_top_genes_by_transcripts(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Per assembly, the genes with the most distinct transcripts (top-k)."""
    genes = AN.gene_summary(_lines(spark, root)).select("accession", "gene_id", "n_transcripts")
    w = Window.partitionBy("accession").orderBy(F.col("n_transcripts").desc(), F.col("gene_id"))
    return (genes.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("accession", F.col("rank").cast("int").alias("rank"), "gene_id", "n_transcripts"))


def annotation_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeat lines per assembly."""
    lines = _lines(spark, root)
    distinct = (lines.groupBy("accession", "record_type", "info").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("accession")
                .agg(F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_distinct_lines"),
                     F.countDistinct("record_type").alias("n_record_types")))
    return distinct.select("accession", "n_lines", "n_distinct_lines",
                           (F.col("n_lines") - F.col("n_distinct_lines")).alias("n_repeated"),
                           "n_record_types")


ANNOTATION_LINE_DEDUP_SQL = """
SELECT accession, count(*) AS n_lines, count(DISTINCT (record_type, info)) AS n_distinct_lines,
       count(*) - count(DISTINCT (record_type, info)) AS n_repeated,
       count(DISTINCT record_type) AS n_record_types
FROM annotation_lines GROUP BY accession
"""


def annotation_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """How often each attribute key appears, and how often with a value that
    has spaces (and is therefore dropped).

    Non-blank items are exploded with their position; an item is the first
    of its key in its line when the key's first position in the line's key
    list is the item's own, which counts lines without a line identifier.
    One scan and one partially aggregated group-by on the key.
    """
    info = F.col("info")
    items = (_lines(spark, root)
             .select(G.item_first_tokens(info).alias("keys"), G.item_rests(info).alias("rests"))
             .select("keys", F.posexplode(F.arrays_zip("keys", "rests")).alias("pos", "it"))
             .select(F.col("it.keys").alias("key"), G.token_count_class(F.col("it.rests")).alias("n"),
                     (F.array_position("keys", F.col("it.keys")) == F.col("pos") + 1).alias("first")))
    return (items.groupBy("key")
            .agg(F.count(F.when(F.col("n") == 2, 1)).alias("n_two_token"),
                 F.count(F.when(F.col("n") > 2, 1)).alias("n_multi_token"),
                 F.count(F.when(F.col("first"), 1)).alias("n_lines"))
            .withColumn("listed", F.col("key").isin(*S.ANNOTATION_KEYS)))


def annotation_rejected_items(spark: SparkSession, root: str) -> DataFrame:
    """Annotation lines that lose items during widening, with the count lost."""
    return (_lines(spark, root)
            .select("accession", "record_type", "info", G.ignored_item_count(F.col("info")).alias("n_ignored"))
            .filter(F.col("n_ignored") > 0))
