"""Species-level jobs: one row per host species (a specimen taxId).

A species is a taxId that at least one current readable specimen carries.
Symbionts and metagenomes are placed under a species through their host
(see :mod:`taxaflow.operators.hosts`).  The representative organism name
of a species is the folded ``organism`` of its smallest-accession specimen.

All aggregations group by ``tax_id`` with map-side partial aggregation, so
a species holding a large share of the specimens does not move its raw
member rows to one task; only the final per-species values are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxaflow import schemas as S
from taxaflow.functions import documents as D
from taxaflow.operators import curation as CU
from taxaflow.operators import hosts as H
from taxaflow.operators import records as R
from taxaflow.operators import samples as SM
from taxaflow.operators import taxonomy as TX
from taxaflow.operators.skew import shuffled
from taxaflow.plans.common import SQL_CURRENT, load, readable, specimens, sql_fold
from taxaflow.sources import tables as TB

LINK_FIELDS = ("role", "taxId", "checklist", "derived_from", "symbiont_of")


def _runs(spark, root, *cols):
    return load(spark, root, TB.READ_RUNS, *cols)


def _assemblies(spark, root, *cols):
    return load(spark, root, TB.ASSEMBLIES, *cols)


def species_flags(spark: SparkSession, root: str, sp: DataFrame) -> DataFrame:
    """Per species: ``tax_id, organism, n_specimens, n_runs, n_assemblies,
    annotated`` from specimen rows with ``accession, taxId, organism``."""
    counted = R.with_record_counts(
        sp, _runs(spark, root, "sample_accession", "run_accession"),
        _assemblies(spark, root, "sample_accession", "accession"))
    per_species = (counted.groupBy(F.col("taxId").alias("tax_id"))
                   .agg(F.min(F.struct("accession", "organism")).getField("organism").alias("organism"),
                        F.count(F.lit(1)).alias("n_specimens"),
                        F.sum("n_runs").alias("n_runs"),
                        F.sum("n_assemblies").alias("n_assemblies")))
    annotated = CU.annotated_organisms(load(spark, root, TB.PORTAL_OVERRIDES)).select(
        "organism", F.lit(True).alias("annotated"))
    return (per_species.join(annotated, "organism", "left")
            .withColumn("annotated", F.coalesce("annotated", F.lit(False))))


def species_progress_summary(spark: SparkSession, root: str) -> DataFrame:
    """Specimens, runs, assemblies and progress status per host species."""
    flags = species_flags(spark, root, specimens(spark, root, "organism"))
    return flags.select(
        "tax_id", "organism", "n_specimens", F.col("n_runs").cast("bigint").alias("n_runs"),
        F.col("n_assemblies").cast("bigint").alias("n_assemblies"),
        SM.species_status(F.col("annotated"), F.col("n_assemblies") > 0, F.col("n_runs") > 0)
        .alias("current_status"))


SPECIES_PROGRESS_SUMMARY_SQL = f"""
WITH {SQL_CURRENT},
sp AS (SELECT accession, taxId, {sql_fold('organism')} AS organism,
              characteristics['organism'] IS NOT NULL AS has_org
       FROM s WHERE role = 'specimen' AND taxId IS NOT NULL),
r AS (SELECT sample_accession, count(DISTINCT run_accession) AS n FROM read_runs GROUP BY 1),
a AS (SELECT sample_accession, count(DISTINCT accession) AS n FROM genome_assemblies GROUP BY 1),
g AS (SELECT sp.taxId AS tax_id,
             arg_min_null(CASE WHEN has_org THEN organism END, sp.accession) AS organism,
             count(*) AS n_specimens, sum(coalesce(r.n, 0)) AS n_runs, sum(coalesce(a.n, 0)) AS n_assemblies
      FROM sp LEFT JOIN r ON r.sample_accession = sp.accession
              LEFT JOIN a ON a.sample_accession = sp.accession GROUP BY sp.taxId),
o AS (SELECT organism FROM portal_overrides
      WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
        AND json_type(doc, '$.annotation') = 'ARRAY' AND json_array_length(doc, '$.annotation') > 0)
SELECT tax_id, g.organism, n_specimens, n_runs::BIGINT AS n_runs, n_assemblies::BIGINT AS n_assemblies,
       CASE WHEN o.organism IS NOT NULL THEN 'Annotation Complete'
            WHEN n_assemblies > 0 THEN 'Assemblies - Submitted'
            WHEN n_runs > 0 THEN 'Raw Data - Submitted'
            ELSE 'Submitted to BioSamples' END AS current_status
FROM g LEFT JOIN o ON o.organism = g.organism
"""


def _done(flag: Column) -> Column:
    return F.when(flag, F.lit(S.DONE)).otherwise(F.lit(S.WAITING))


def species_status_ladder(spark: SparkSession, root: str) -> DataFrame:
    """The six-stage Done/Waiting tracking ladder and current status."""
    flags = species_flags(spark, root, specimens(spark, root, "organism"))
    has_runs, has_asm = F.col("n_runs") > 0, F.col("n_assemblies") > 0
    return flags.select(
        "tax_id",
        SM.species_status(F.col("annotated"), has_asm, has_runs).alias("current_status"),
        F.lit(S.DONE).alias("biosamples"), _done(has_runs).alias("mapped_reads"),
        _done(has_asm).alias("assemblies"), _done(has_runs).alias("raw_data"),
        F.lit(S.WAITING).alias("annotation"), _done(F.col("annotated")).alias("annotation_complete"))


def tracking_system(has_runs: Column, has_asm: Column, annotated: Column) -> Column:
    """The ranked ``trackingSystem`` array of the species record."""
    stages = [("biosamples", F.lit(S.DONE)), ("mapped_reads", _done(has_runs)),
              ("assemblies", _done(has_asm)), ("raw_data", _done(has_runs)),
              ("annotation", F.lit(S.WAITING)), ("annotation_complete", _done(annotated))]
    return F.array(*[F.struct(F.lit(n).alias("name"), st.alias("status"), F.lit(i + 1).alias("rank"))
                     for i, (n, st) in enumerate(stages)])


def _species_ids(samples: DataFrame) -> DataFrame:
    return (SM.specimens_only(samples).select(F.col("taxId").alias("tax_id")).distinct())


def symbiont_status_of(samples: DataFrame, assemblies: DataFrame) -> DataFrame:
    """Per species: placed symbionts, their distinct assemblies and the two
    symbiont status fields, from readable samples with the link fields."""
    species = _species_ids(samples)
    placed = (H.symbiont_hosts(samples).filter(F.col("host_tax_id").isNotNull())
              .select("accession", F.col("host_tax_id").alias("tax_id"))
              .join(species, "tax_id", "left_semi"))
    asm = (assemblies.select(F.col("sample_accession").alias("member"), F.col("accession").alias("asm")))
    per_species = (placed.join(asm, placed.accession == asm.member, "left")
                   .groupBy("tax_id")
                   .agg(F.countDistinct("accession").alias("n_symbionts"),
                        F.countDistinct("asm").alias("n_symbiont_assemblies")))
    out = species.join(per_species, "tax_id", "left").select(
        "tax_id", F.coalesce("n_symbionts", F.lit(0)).alias("n_symbionts"),
        F.coalesce("n_symbiont_assemblies", F.lit(0)).alias("n_symbiont_assemblies"))
    return out.select(
        "*",
        F.when(F.col("n_symbionts") > 0, F.lit(S.STATUS_BIOSAMPLES)).alias("symbionts_biosamples_status"),
        F.when(F.col("n_symbiont_assemblies") > 0, F.lit(S.STATUS_SYMBIONT_ASSEMBLIES))
        .alias("symbionts_assemblies_status"))


def species_symbiont_status(spark: SparkSession, root: str) -> DataFrame:
    """Symbionts placed under each species and the symbiont status fields."""
    return symbiont_status_of(readable(spark, root, *LINK_FIELDS),
                              _assemblies(spark, root, "sample_accession", "accession"))


def species_role_counts(spark: SparkSession, root: str) -> DataFrame:
    """Co-group members by host taxon, including hosts without a specimen."""
    keys = H.member_keys(readable(spark, root, *LINK_FIELDS)).filter(F.col("key_tax_id").isNotNull())

    def n(role):
        return F.count(F.when(F.col("role") == role, 1)).alias(f"n_{role}s")
    return (keys.groupBy(F.col("key_tax_id").alias("tax_id"))
            .agg(n(S.SPECIMEN), n(S.SYMBIONT), n(S.METAGENOME))
            .withColumn("has_specimen", F.col("n_specimens") > 0))


def tolids_of(specimen_rows: DataFrame) -> DataFrame:
    """Distinct ToL ids per species from specimen rows with ``taxId, tolid``;
    a specimen without one adds a null member, placed first."""
    pairs = specimen_rows.select(F.col("taxId").alias("tax_id"), "tolid").distinct()
    grouped = pairs.groupBy("tax_id").agg(
        F.array_sort(F.collect_list("tolid")).alias("ids"),
        F.max(F.col("tolid").isNull()).alias("has_null"))
    return grouped.select(
        "tax_id",
        F.when(F.col("has_null"), F.concat(F.array(F.lit(None).cast("string")), F.col("ids")))
        .otherwise(F.col("ids")).alias("tolids"),
        F.size("ids").cast("int").alias("n_tolids"))


def species_tolids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct specimen ToL ids per species; a missing one is a null member."""
    return tolids_of(specimens(spark, root, "tolid"))


def species_geo_list(spark: SparkSession, root: str) -> DataFrame:
    """One geography entry per specimen of each species."""
    sp = specimens(spark, root, "organism", "sex", "organism_part", "lat", "lon", "locality")
    named = CU.with_common_name(sp, load(spark, root, TB.COMMON_NAMES))
    return named.select(F.col("taxId").alias("tax_id"), "accession", "organism", "common_name", "sex",
                        "organism_part", "lat", F.col("lon").alias("lng"), "locality")


SPECIES_GEO_LIST_SQL = f"""
WITH {SQL_CURRENT},
sp AS (SELECT accession, taxId,
              CASE WHEN characteristics['organism'] IS NOT NULL THEN {sql_fold('organism')} END AS organism,
              CASE WHEN characteristics['sex'] IS NOT NULL THEN {sql_fold('sex')} END AS sex,
              CASE WHEN characteristics['organism part'] IS NOT NULL THEN {sql_fold('organism part')} END AS organism_part,
              CASE WHEN characteristics['geographic location (latitude)'] IS NOT NULL
                   THEN {sql_fold('geographic location (latitude)')} END AS lat,
              CASE WHEN characteristics['geographic location (longitude)'] IS NOT NULL
                   THEN {sql_fold('geographic location (longitude)')} END AS lng,
              CASE WHEN characteristics['geographic location (region and locality)'] IS NOT NULL
                   THEN {sql_fold('geographic location (region and locality)')} END AS locality
       FROM s WHERE role = 'specimen' AND taxId IS NOT NULL),
h AS (SELECT scientific_name, arg_min_null(commonName, hit_rank) AS cn FROM common_names GROUP BY 1)
SELECT taxId AS tax_id, accession, organism,
       CASE WHEN organism IS NULL OR organism = '' THEN NULL ELSE coalesce(h.cn, 'Not specified') END AS common_name,
       sex, organism_part, lat, lng, locality
FROM sp LEFT JOIN h ON h.scientific_name = sp.organism
"""


def member_records(spark: SparkSession, root: str, samples: DataFrame) -> DataFrame:
    """Distinct runs and assemblies of every placed member:
    ``tax_id, role, member_accession, record_kind, record_accession``."""
    members = H.placed_members(samples).withColumnRenamed("accession", "member_accession")
    runs = (_runs(spark, root, "sample_accession", "run_accession")
            .select(F.col("sample_accession").alias("member_accession"),
                    F.lit("run").alias("record_kind"), F.col("run_accession").alias("record_accession")))
    asm = (_assemblies(spark, root, "sample_accession", "accession")
           .select(F.col("sample_accession").alias("member_accession"),
                   F.lit("assembly").alias("record_kind"), F.col("accession").alias("record_accession")))
    records = runs.unionByName(asm).distinct()
    return members.join(records, "member_accession").select(
        "tax_id", "role", "member_accession", "record_kind", "record_accession")


def species_data_hoist(spark: SparkSession, root: str) -> DataFrame:
    """Every run and assembly a species inherits from its members, by role."""
    return member_records(spark, root, readable(spark, root, *LINK_FIELDS))


def curated_fields(doc: Column) -> dict[str, Column]:
    """Curated overlay values of a (readable or null) portal document."""
    def present(key):
        return D.json_has_key(doc, key)
    return {
        "has_common_name": present("commonName"),
        "doc_common_name": D.json_text(doc, "commonName"),
        "common_name_source": F.when(present("commonNameSource"), D.json_text(doc, "commonNameSource"))
        .otherwise(F.lit("NCBI_taxon")),
        "show_tolqc": F.when(present("show_tolqc"), D.json_text(doc, "show_tolqc").try_cast("boolean"))
        .otherwise(F.lit(False)),
        "nbnatlas": F.when(present("nbnatlas"), D.json_text(doc, "nbnatlas")),
        "n_genome_notes": F.coalesce(F.json_array_length(D.json_text(doc, "genome_notes")), F.lit(0))
        .cast("int"),
        "genome_notes": F.when(D.json_nonempty_array(doc, "genome_notes"), D.json_text(doc, "genome_notes"))
        .otherwise(F.lit("[]")),
        "annotation": F.when(D.json_nonempty_array(doc, "annotation"), D.json_text(doc, "annotation")),
        "goat_info": F.when(present("goat_info"), F.coalesce(D.json_text(doc, "goat_info"), F.lit("null")))
        .otherwise(F.lit("{}")),
        "annotated": D.json_nonempty_array(doc, "annotation"),
    }


def species_curation(spark: SparkSession, root: str, sp: DataFrame) -> DataFrame:
    """Curated fields of the species of specimen rows; see :func:`curate`."""
    return curate(spark, root, SM.representative(sp, "organism"))


def curate(spark: SparkSession, root: str, species: DataFrame) -> DataFrame:
    """For ``species(tax_id, organism)``, organism being that of the
    representative specimen: base common name and curated fields from the
    organism's readable portal document."""
    named = CU.with_common_name(species, load(spark, root, TB.COMMON_NAMES), out_col="base_common_name",
                                spread_by="tax_id")
    docs = CU.readable_overrides(load(spark, root, TB.PORTAL_OVERRIDES))
    joined = named.join(shuffled(docs), "organism", "left")
    fields = curated_fields(F.col("doc"))
    out = joined.select("tax_id", "organism", "base_common_name",
                        *[c.alias(n) for n, c in fields.items()])
    return out.withColumn(
        "common_name",
        F.when(F.col("has_common_name"), F.col("doc_common_name")).otherwise(F.col("base_common_name")))


def curated_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Curated portal documents applied to each host species."""
    cur = species_curation(spark, root, specimens(spark, root, "organism"))
    return cur.select("tax_id", "organism", "common_name", "common_name_source", "show_tolqc",
                      "nbnatlas", "n_genome_notes", "goat_info", "annotated")


def structured_curated_fields(spark: SparkSession, root: str) -> DataFrame:
    """Curated annotations, genome notes and genome size of each species with
    a lineage, as typed fields."""
    sp = specimens(spark, root, "organism")
    species = SM.representative(sp, "organism")
    lineages = TX.parse_taxon_documents(load(spark, root, TB.TAXON_XML)).filter("has_lineage").select("tax_id")
    docs = CU.readable_overrides(load(spark, root, TB.PORTAL_OVERRIDES))
    return (species.join(lineages, "tax_id", "left_semi").join(docs, "organism", "left")
            .select("tax_id", "organism", *[c.alias(name) for name, c in CU.structured_fields(F.col("doc")).items()]))


def _lineages(spark, root, sp: DataFrame) -> DataFrame:
    ids = sp.select(F.col("taxId").alias("tax_id")).distinct()
    return TX.species_lineages(load(spark, root, TB.TAXON_XML), ids)


def species_lineage_pivot(spark: SparkSession, root: str) -> DataFrame:
    """The lineage of each species pivoted to 33 named ranks (long form)."""
    lin = _lineages(spark, root, specimens(spark, root, with_taxon=False))
    entries = F.array(*[F.struct(F.lit(r).alias("rank"), TX.rank_entry(F.col("lineage"), r).alias("e"))
                        for r in S.TAXONOMY_RANKS])
    return (lin.select("tax_id", F.explode(entries).alias("x"))
            .select("tax_id", "x.rank", F.col("x.e.scientificName").alias("scientific_name"),
                    F.col("x.e.commonName").alias("common_name"), F.col("x.e.tax_id").alias("rank_tax_id")))


def lineage_name_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Scientific and common names of the seven main ranks per species."""
    lin = _lineages(spark, root, specimens(spark, root, with_taxon=False))
    tree = [TX.rank_entry(F.col("lineage"), r) for r in S.TREE_RANKS]
    return lin.select("tax_id",
                      F.array(*[e.getField("scientificName") for e in tree]).alias("scientific_names"),
                      F.array(*[e.getField("commonName") for e in tree]).alias("common_names"))


def taxon_rank_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Species, specimens and assembled species under each higher taxon."""
    sp = specimens(spark, root)
    asm = _assemblies(spark, root, "sample_accession").distinct()
    assembled = sp.join(asm, sp.accession == asm.sample_accession, "left_semi").select(
        "accession", F.lit(True).alias("assembled"))
    per_species = (sp.join(assembled, "accession", "left")
                   .groupBy(F.col("taxId").alias("tax_id"))
                   .agg(F.count(F.lit(1)).alias("n_specimens"),
                        F.coalesce(F.max("assembled"), F.lit(False)).alias("assembled")))
    lin = TX.species_lineages(load(spark, root, TB.TAXON_XML), per_species)
    ranks = S.TREE_RANKS[:6]
    names = F.array(*[F.struct(F.lit(r).alias("rank"),
                               TX.rank_entry(F.col("lineage"), r).getField("scientificName").alias("name"))
                      for r in ranks])
    return (lin.select("n_specimens", "assembled", F.explode(names).alias("x"))
            .groupBy(F.col("x.rank").alias("rank"), F.col("x.name").alias("scientific_name"))
            .agg(F.count(F.lit(1)).alias("n_species"), F.sum("n_specimens").alias("n_specimens"),
                 F.count(F.when(F.col("assembled"), 1)).alias("n_assembled_species")))


def _species_runs(spark, root, sp: DataFrame) -> DataFrame:
    """Distinct (tax_id, run) pairs of specimens, with run volumes."""
    runs = _runs(spark, root, "run_accession", "sample_accession", "read_count", "base_count")
    volumes = (runs.groupBy("run_accession")
               .agg(F.max(R.digits_long(F.col("read_count"))).alias("reads"),
                    F.max(R.digits_long(F.col("base_count"))).alias("bases")))
    owners = runs.select("run_accession", "sample_accession").distinct()
    pairs = (owners.join(sp.select(F.col("accession").alias("sample_accession"),
                                   F.col("taxId").alias("tax_id")), "sample_accession")
             .select("tax_id", "run_accession").distinct())
    return pairs.join(volumes, "run_accession")


def species_sequencing_volume(spark: SparkSession, root: str) -> DataFrame:
    """Distinct runs, reads and bases of each species' specimens."""
    runs = _species_runs(spark, root, specimens(spark, root))
    return (runs.groupBy("tax_id")
            .agg(F.count(F.lit(1)).alias("n_runs"), F.sum("reads").cast("bigint").alias("total_reads"),
                 F.sum("bases").cast("bigint").alias("total_bases"),
                 F.count(F.when(F.col("bases").isNull(), 1)).alias("n_runs_without_bases")))


SPECIES_SEQUENCING_VOLUME_SQL = f"""
WITH {SQL_CURRENT},
sp AS (SELECT accession, taxId FROM s WHERE role = 'specimen' AND taxId IS NOT NULL),
v AS (SELECT run_accession,
             max(CASE WHEN regexp_full_match(read_count, '[0-9]+') THEN read_count::HUGEINT END) AS reads,
             max(CASE WHEN regexp_full_match(base_count, '[0-9]+') THEN base_count::HUGEINT END) AS bases
      FROM read_runs GROUP BY 1),
p AS (SELECT DISTINCT sp.taxId AS tax_id, r.run_accession
      FROM read_runs r JOIN sp ON sp.accession = r.sample_accession)
SELECT tax_id, count(*) AS n_runs, sum(reads)::BIGINT AS total_reads, sum(bases)::BIGINT AS total_bases,
       count(*) FILTER (WHERE bases IS NULL) AS n_runs_without_bases
FROM p JOIN v USING (run_accession) GROUP BY tax_id
"""


def top_species_by_bases(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The species with the most sequenced bases (a top-k report)."""
    runs = _species_runs(spark, root, specimens(spark, root))
    totals = (runs.groupBy("tax_id")
              .agg(F.sum(F.coalesce("bases", F.lit(0))).cast("bigint").alias("total_bases"),
                   F.count(F.lit(1)).alias("n_runs")))
    top = totals.orderBy(F.col("total_bases").desc(), F.col("tax_id").asc()).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("total_bases").desc(), F.col("tax_id").asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "tax_id", "total_bases", "n_runs")


TOP_SPECIES_BY_BASES_SQL = f"""
WITH {SQL_CURRENT},
sp AS (SELECT accession, taxId FROM s WHERE role = 'specimen' AND taxId IS NOT NULL),
v AS (SELECT run_accession,
             coalesce(max(CASE WHEN regexp_full_match(base_count, '[0-9]+') THEN base_count::HUGEINT END), 0) AS bases
      FROM read_runs GROUP BY 1),
p AS (SELECT DISTINCT sp.taxId AS tax_id, r.run_accession
      FROM read_runs r JOIN sp ON sp.accession = r.sample_accession),
t AS (SELECT tax_id, sum(bases)::BIGINT AS total_bases, count(*) AS n_runs
      FROM p JOIN v USING (run_accession) GROUP BY tax_id)
SELECT (row_number() OVER (ORDER BY total_bases DESC, tax_id))::INTEGER AS rank, tax_id, total_bases, n_runs
FROM t ORDER BY rank LIMIT 20
"""


def project_progress_report(spark: SparkSession, root: str) -> DataFrame:
    """Host species and specimens per project name and species status."""
    sp = specimens(spark, root, "organism", "first_project")
    flags = species_flags(spark, root, sp)
    status = flags.select(
        "tax_id",
        SM.species_status(F.col("annotated"), F.col("n_assemblies") > 0, F.col("n_runs") > 0)
        .alias("current_status"))
    return (sp.select(F.col("taxId").alias("tax_id"), F.col("first_project").alias("project"))
            .join(status, "tax_id")
            .groupBy("project", "current_status")
            .agg(F.countDistinct("tax_id").alias("n_species"), F.count(F.lit(1)).alias("n_specimens")))


def phylogenetic_error_table(spark: SparkSession, root: str) -> DataFrame:
    """Species whose taxonomy document lacks a lineage."""
    sp = specimens(spark, root, "organism")
    rep = SM.representative(sp, "organism")
    docs = TX.parse_taxon_documents(load(spark, root, TB.TAXON_XML)).filter("has_lineage").select("tax_id")
    missing = rep.join(docs, "tax_id", "left_anti")
    named = CU.with_common_name(missing, load(spark, root, TB.COMMON_NAMES), first_rank_only=True,
                                spread_by="tax_id")
    return named.select(F.col("tax_id").cast("string").alias("tax_id"),
                        F.col("organism").alias("scientific_name"), "common_name")


SPECIES_TOLIDS_SQL = f"""
WITH {SQL_CURRENT},
t AS (SELECT DISTINCT taxId AS tax_id,
             CASE WHEN characteristics['tolid'] IS NOT NULL THEN {sql_fold('tolid')} END AS tolid
      FROM s WHERE role = 'specimen' AND taxId IS NOT NULL)
SELECT tax_id,
       CASE WHEN bool_or(tolid IS NULL) THEN list_prepend(NULL, list_sort(list(tolid) FILTER (WHERE tolid IS NOT NULL)))
            ELSE list_sort(list(tolid) FILTER (WHERE tolid IS NOT NULL)) END AS tolids,
       (count(tolid))::INTEGER AS n_tolids
FROM t GROUP BY tax_id
"""


_SQL_SPECIES_BASE = f"""
WITH {SQL_CURRENT},
sp AS (SELECT accession, taxId,
              CASE WHEN characteristics['organism'] IS NOT NULL THEN {sql_fold('organism')} END AS organism,
              characteristics['project name'][1].text AS project
       FROM s WHERE role = 'specimen' AND taxId IS NOT NULL),
o AS (SELECT organism FROM portal_overrides
      WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
        AND json_type(doc, '$.annotation') = 'ARRAY' AND json_array_length(doc, '$.annotation') > 0),
g AS (SELECT taxId AS tax_id, arg_min_null(organism, accession) AS organism,
             bool_or(accession IN (SELECT sample_accession FROM read_runs)) AS has_runs,
             bool_or(accession IN (SELECT sample_accession FROM genome_assemblies)) AS has_asm
      FROM sp GROUP BY taxId),
st AS (SELECT g.*, o.organism IS NOT NULL AS annotated,
              CASE WHEN o.organism IS NOT NULL THEN 'Annotation Complete'
                   WHEN has_asm THEN 'Assemblies - Submitted'
                   WHEN has_runs THEN 'Raw Data - Submitted'
                   ELSE 'Submitted to BioSamples' END AS current_status
       FROM g LEFT JOIN o ON o.organism = g.organism)"""

SPECIES_STATUS_LADDER_SQL = _SQL_SPECIES_BASE + """
SELECT tax_id, current_status, 'Done' AS biosamples,
       CASE WHEN has_runs THEN 'Done' ELSE 'Waiting' END AS mapped_reads,
       CASE WHEN has_asm THEN 'Done' ELSE 'Waiting' END AS assemblies,
       CASE WHEN has_runs THEN 'Done' ELSE 'Waiting' END AS raw_data,
       'Waiting' AS annotation,
       CASE WHEN annotated THEN 'Done' ELSE 'Waiting' END AS annotation_complete
FROM st
"""

PROJECT_PROGRESS_REPORT_SQL = _SQL_SPECIES_BASE + """
SELECT sp.project, st.current_status, count(DISTINCT sp.taxId) AS n_species, count(*) AS n_specimens
FROM sp JOIN st ON st.tax_id = sp.taxId GROUP BY 1, 2
"""

SPECIES_SYMBIONT_STATUS_SQL = f"""
WITH {SQL_CURRENT},
t AS (SELECT DISTINCT taxId AS tax_id FROM s WHERE role = 'specimen' AND taxId IS NOT NULL),
y AS (SELECT y.accession, h.taxId AS tax_id
      FROM s y JOIN s h ON h.accession = y.characteristics['sample symbiont of'][1].text
      WHERE y.role = 'symbiont' AND h.taxId IN (SELECT tax_id FROM t)),
c AS (SELECT y.tax_id, count(DISTINCT y.accession) AS n_symbionts, count(DISTINCT a.accession) AS n_asm
      FROM y LEFT JOIN genome_assemblies a ON a.sample_accession = y.accession GROUP BY y.tax_id)
SELECT t.tax_id, coalesce(n_symbionts, 0) AS n_symbionts, coalesce(n_asm, 0) AS n_symbiont_assemblies,
       CASE WHEN coalesce(n_symbionts, 0) > 0 THEN 'Submitted to BioSamples' END AS symbionts_biosamples_status,
       CASE WHEN coalesce(n_asm, 0) > 0 THEN 'Assemblies Submitted' END AS symbionts_assemblies_status
FROM t LEFT JOIN c ON c.tax_id = t.tax_id
"""


def _species_role_counts_sql() -> str:
    from taxaflow.plans.hosts import METAGENOME_WALK_SQL_CTE

    return METAGENOME_WALK_SQL_CTE + """,
keys AS (
  SELECT accession, 'specimen' AS role, taxId AS k FROM s WHERE role = 'specimen'
  UNION ALL
  SELECT y.accession, 'symbiont', h.taxId FROM s y
  LEFT JOIN s h ON h.accession = y.characteristics['sample symbiont of'][1].text WHERE y.role = 'symbiont'
  UNION ALL
  SELECT accession, 'metagenome', host_tax_id FROM walk)
SELECT k AS tax_id, count(*) FILTER (WHERE role = 'specimen') AS n_specimens,
       count(*) FILTER (WHERE role = 'symbiont') AS n_symbionts,
       count(*) FILTER (WHERE role = 'metagenome') AS n_metagenomes,
       count(*) FILTER (WHERE role = 'specimen') > 0 AS has_specimen
FROM keys WHERE k IS NOT NULL GROUP BY k
"""


SPECIES_ROLE_COUNTS_SQL = _species_role_counts_sql()


CURATED_OVERLAY_SQL = _SQL_SPECIES_BASE + """,
h AS (SELECT scientific_name, arg_min_null(commonName, hit_rank) AS cn FROM common_names GROUP BY 1),
d AS (SELECT organism, doc FROM portal_overrides WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
j AS (SELECT st.tax_id, st.organism,
             CASE WHEN st.organism IS NULL OR st.organism = '' THEN NULL
                  ELSE coalesce(h.cn, 'Not specified') END AS base, d.doc,
             coalesce(list_contains(json_keys(d.doc), 'commonName'), false) AS has_cn,
             coalesce(list_contains(json_keys(d.doc), 'commonNameSource'), false) AS has_src,
             coalesce(list_contains(json_keys(d.doc), 'show_tolqc'), false) AS has_qc,
             coalesce(list_contains(json_keys(d.doc), 'nbnatlas'), false) AS has_nbn,
             coalesce(list_contains(json_keys(d.doc), 'goat_info'), false) AS has_goat
      FROM st LEFT JOIN h ON h.scientific_name = st.organism LEFT JOIN d ON d.organism = st.organism)
SELECT tax_id, organism,
       CASE WHEN has_cn THEN json_extract_string(doc, '$.commonName') ELSE base END AS common_name,
       CASE WHEN has_src THEN json_extract_string(doc, '$.commonNameSource') ELSE 'NCBI_taxon' END
         AS common_name_source,
       CASE WHEN has_qc THEN TRY_CAST(json_extract_string(doc, '$.show_tolqc') AS BOOLEAN) ELSE false END
         AS show_tolqc,
       CASE WHEN has_nbn THEN json_extract_string(doc, '$.nbnatlas') END AS nbnatlas,
       (CASE WHEN json_type(doc, '$.genome_notes') = 'ARRAY' THEN json_array_length(doc, '$.genome_notes')
             ELSE 0 END)::INTEGER AS n_genome_notes,
       CASE WHEN has_goat THEN json_extract(doc, '$.goat_info')::VARCHAR ELSE '{}' END AS goat_info,
       coalesce(json_type(doc, '$.annotation') = 'ARRAY' AND json_array_length(doc, '$.annotation') > 0, false)
         AS annotated
FROM j
"""


def _species_data_hoist_sql() -> str:
    from taxaflow.plans.hosts import METAGENOME_WALK_SQL_CTE

    return METAGENOME_WALK_SQL_CTE + """,
keys AS (
  SELECT accession, 'specimen' AS role, taxId AS k FROM s WHERE role = 'specimen'
  UNION ALL
  SELECT y.accession, 'symbiont', h.taxId FROM s y
  JOIN s h ON h.accession = y.characteristics['sample symbiont of'][1].text WHERE y.role = 'symbiont'
  UNION ALL
  SELECT accession, 'metagenome', host_tax_id FROM walk),
placed AS (SELECT * FROM keys
           WHERE k IN (SELECT taxId FROM s WHERE role = 'specimen' AND taxId IS NOT NULL)),
rec AS (SELECT DISTINCT sample_accession, 'run' AS record_kind, run_accession AS record_accession FROM read_runs
        UNION SELECT DISTINCT sample_accession, 'assembly', accession FROM genome_assemblies)
SELECT placed.k AS tax_id, placed.role, placed.accession AS member_accession, rec.record_kind,
       rec.record_accession
FROM placed JOIN rec ON rec.sample_accession = placed.accession
"""


SPECIES_DATA_HOIST_SQL = _species_data_hoist_sql()
