"""Genome-annotation attribute lines.

Widening is a per-line projection (one stage, no shuffle); the profiles
aggregate per assembly or per key with map-side partial aggregation, so an
assembly holding a large share of the lines does not send its raw lines to
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxaflow import schemas as S
from taxaflow.functions import gtf as G


def widen(lines: DataFrame, keys=S.ANNOTATION_KEYS) -> DataFrame:
    """``accession, record_type`` and one column per listed key."""
    parsed = lines.select("accession", "record_type",
                          F.reverse(G.pair_keys(F.col("info"))).alias("rk"),
                          G.pair_values(F.col("info")).alias("v"))
    return parsed.select("accession", "record_type",
                         *[G.last_value(F.col("rk"), F.col("v"), k).alias(k) for k in keys])


def gene_summary(lines: DataFrame) -> DataFrame:
    """Per (accession, gene_id): lines, distinct transcripts and exons,
    smallest biotype and name.  Lines without a gene id are dropped.

    The null-gene group is removed after aggregation through an aggregate
    flag: a filter on the parsed gene id itself would be pushed below the
    projection and parse every line a second time.  Distinct transcripts
    and exons are per-gene sets, which stay small.
    """
    genes = widen(lines, ("gene_id", "gene_biotype", "transcript_id", "exon_id", "gene_name"))
    return (genes.groupBy("accession", "gene_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.size(F.collect_set("transcript_id")).cast("bigint").alias("n_transcripts"),
                 F.size(F.collect_set("exon_id")).cast("bigint").alias("n_exons"),
                 F.min("gene_biotype").alias("gene_biotype"),
                 F.min("gene_name").alias("gene_name"),
                 F.max(F.col("gene_id").isNotNull()).alias("has_gene"))
            .filter("has_gene").drop("has_gene"))


def genes_by_assembly(lines: DataFrame) -> DataFrame:
    """``accession, n_genes, n_coding_genes`` of every assembly with lines: its
    distinct genes, and those that some line calls protein coding."""
    genes = widen(lines, ("gene_id", "gene_biotype")).groupBy("accession", "gene_id").agg(
        F.max(F.col("gene_biotype").eqNullSafe("protein_coding")).alias("coding"))
    return genes.groupBy("accession").agg(
        F.count("gene_id").alias("n_genes"),
        F.count(F.when(F.col("coding"), F.col("gene_id"))).alias("n_coding_genes"))


def gene_models(lines: DataFrame) -> DataFrame:
    """``accession, gene_id, transcripts``: every gene with its transcripts,
    and for these their exons in order and their proteins.

    An exon number that is no short whole number counts as unknown and comes
    last.  Repeated lines and their order make no difference."""
    parsed = widen(lines, ("gene_id", "transcript_id", "exon_number", "exon_id", "protein_id"))
    number = F.when(F.col("exon_number").rlike("^[0-9]{1,9}$"), F.col("exon_number").try_cast("int"))
    exon = F.when((F.col("record_type") == "exon") & F.col("exon_id").isNotNull(), F.struct(
        number.isNull().alias("unknown"), number.alias("exon_number"), F.col("exon_id")))
    transcripts = parsed.groupBy("accession", "gene_id", "transcript_id").agg(
        F.array_sort(F.collect_set(exon)).alias("exons"), F.array_sort(F.collect_set("protein_id")).alias("protein_ids"))
    ordered = F.transform("exons", lambda e: F.struct(e["exon_number"].alias("exon_number"), e["exon_id"].alias("exon_id")))
    model = F.when(F.col("transcript_id").isNotNull(), F.struct("transcript_id", ordered.alias("exons"), "protein_ids"))
    # As in gene_summary, lines without a gene go after the aggregation.
    return (transcripts.groupBy("accession", "gene_id")
            .agg(F.array_sort(F.collect_list(model)).alias("transcripts"), F.max(F.col("gene_id").isNotNull()).alias("has_gene"))
            .filter("has_gene").drop("has_gene"))
