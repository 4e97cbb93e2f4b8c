"""Sample-level jobs: routing, quarantine of unknown checklists, statuses,
attribute profiles and coordinates.

Every job starts from the current readable version of each sample (highest
arrival ``seq``, status 200) unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxaflow import schemas as S
from taxaflow.functions import attributes as A
from taxaflow.operators import curation as CU
from taxaflow.operators import records as R
from taxaflow.operators import samples as SM
from taxaflow.plans.common import SQL_CURRENT, load, readable, specimens, sql_fold
from taxaflow.sources import tables as TB


def sample_classification(spark: SparkSession, root: str) -> DataFrame:
    """Route every readable sample to specimen, symbiont, metagenome or error."""
    return readable(spark, root, "checklist", "role").select("accession", "checklist", "role")


SAMPLE_CLASSIFICATION_SQL = f"""
WITH {SQL_CURRENT}
SELECT accession, checklist, role FROM s
"""


def checklist_error_table(spark: SparkSession, root: str) -> DataFrame:
    """Samples with an unknown or missing checklist and the offending value."""
    return (readable(spark, root, "checklist", "role")
            .filter(F.col("role") == S.ERROR)
            .select(F.col("accession").alias("biosample_id"),
                    SM.checklist_error_value(F.col("checklist")).alias("checklist")))


CHECKLIST_ERROR_TABLE_SQL = f"""
WITH {SQL_CURRENT}
SELECT accession AS biosample_id, coalesce(checklist, 'Wasn''t found') AS checklist
FROM s WHERE role = 'error'
"""


def checklist_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Checklist values as submitted, flagging near misses of known ones."""
    known = F.col("checklist").isin(*S.KNOWN_CHECKLISTS)
    normalised = F.upper(F.trim(F.col("checklist")))
    return (readable(spark, root, "checklist")
            .groupBy("checklist").agg(F.count(F.lit(1)).alias("n_samples"))
            .select("checklist", "n_samples",
                    F.coalesce(known, F.lit(False)).alias("known"),
                    F.coalesce(~known & normalised.isin(*S.KNOWN_CHECKLISTS),
                               F.lit(False)).alias("near_known")))


CHECKLIST_VALUE_REPORT_SQL = f"""
WITH {SQL_CURRENT}
SELECT checklist, count(*) AS n_samples,
       coalesce(checklist IN ('ERC000053', 'ERC000013', 'ERC000047'), false) AS known,
       coalesce(checklist NOT IN ('ERC000053', 'ERC000013', 'ERC000047')
                AND upper(trim(checklist)) IN ('ERC000053', 'ERC000013', 'ERC000047'), false) AS near_known
FROM s GROUP BY checklist
"""


def current_sample_versions(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every accession, readable or not."""
    bs = load(spark, root, TB.SAMPLE_REGISTRY, "accession", "taxId", "status", "seq", "updated_at")
    return (bs.groupBy("accession")
            .agg(F.max_by(F.struct("taxId", "status", "seq", "updated_at"), F.col("seq")).alias("v"),
                 F.countDistinct("seq").alias("n_versions"))
            .select("accession", "v.taxId", "v.status", "v.seq", "v.updated_at", "n_versions",
                    (F.col("v.status") == 200).alias("readable")))


CURRENT_SAMPLE_VERSIONS_SQL = """
SELECT accession, arg_max_null(taxId, seq) AS taxId, arg_max(status, seq) AS status, max(seq) AS seq,
       arg_max_null(updated_at, seq) AS updated_at, count(DISTINCT seq) AS n_versions,
       arg_max(status, seq) = 200 AS readable
FROM biosamples GROUP BY accession
"""


def sample_tracking_status(spark: SparkSession, root: str) -> DataFrame:
    """Submission status of each readable sample from its runs and assemblies."""
    samples = readable(spark, root).select("accession")
    counted = R.with_record_counts(
        samples, load(spark, root, TB.READ_RUNS, "sample_accession", "run_accession"),
        load(spark, root, TB.ASSEMBLIES, "sample_accession", "accession"))
    return counted.select("accession", F.col("n_runs").cast("bigint").alias("n_runs"),
                          F.col("n_assemblies").cast("bigint").alias("n_assemblies"),
                          SM.tracking_status(F.col("n_runs"), F.col("n_assemblies"))
                          .alias("tracking_status"))


SAMPLE_TRACKING_STATUS_SQL = f"""
WITH {SQL_CURRENT},
r AS (SELECT sample_accession, count(DISTINCT run_accession) AS n FROM read_runs GROUP BY 1),
a AS (SELECT sample_accession, count(DISTINCT accession) AS n FROM genome_assemblies GROUP BY 1)
SELECT s.accession, coalesce(r.n, 0) AS n_runs, coalesce(a.n, 0) AS n_assemblies,
       CASE WHEN coalesce(r.n, 0) > 0 THEN 'Raw Data - Submitted'
            WHEN coalesce(a.n, 0) > 0 THEN 'Assemblies - Submitted'
            ELSE 'Submitted to BioSamples' END AS tracking_status
FROM s LEFT JOIN r ON r.sample_accession = s.accession
       LEFT JOIN a ON a.sample_accession = s.accession
"""


def attribute_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How often each attribute is present and filled in, per sample role."""
    filled = F.transform(
        F.map_entries(F.col("characteristics")),
        lambda e: F.struct(
            e.getField("key").alias("field_name"),
            F.coalesce(F.get(e.getField("value"), 0).getField("text") != "", F.lit(False))
            .alias("has_text")))
    samples = readable(spark, root, "role", extra={"fields": filled})
    per_role = samples.groupBy("role").agg(F.count(F.lit(1)).alias("role_samples"))
    cells = (samples.select("role", F.explode("fields").alias("f"))
             .groupBy("role", F.col("f.field_name").alias("field_name"))
             .agg(F.count(F.lit(1)).alias("n_samples"),
                  F.count(F.when(F.col("f.has_text"), 1)).alias("n_with_text")))
    return (cells.join(per_role, "role")
            .select("role", "field_name", "n_samples", "n_with_text",
                    (F.col("n_samples") / F.col("role_samples")).alias("share")))


ATTRIBUTE_COVERAGE_SQL = f"""
WITH {SQL_CURRENT},
e AS (SELECT role, unnest(map_keys(characteristics)) AS field_name,
             unnest(map_values(characteristics)) AS v FROM s),
n AS (SELECT role, count(*) AS total FROM s GROUP BY role)
SELECT e.role, field_name, count(*) AS n_samples,
       count(*) FILTER (WHERE v[1].text IS NOT NULL AND v[1].text <> '') AS n_with_text,
       count(*) / any_value(n.total) AS share
FROM e JOIN n ON n.role = e.role GROUP BY e.role, field_name
"""


def attribute_fold_long(spark: SparkSession, root: str) -> DataFrame:
    """Every attribute of every readable sample folded into strings."""
    samples = readable(spark, root, "characteristics")
    exploded = samples.select("accession", F.explode("characteristics").alias("field_name", "v"))
    return exploded.select(
        "accession", "field_name",
        F.coalesce(A.fold_texts_of(F.col("v")), F.lit("")).alias("field_value"),
        F.coalesce(A.fold_units_of(F.col("v")), F.lit("")).alias("unit"),
        F.coalesce(A.fold_first_terms_of(F.col("v")), F.lit("")).alias("ontology_term"),
        F.coalesce(F.size("v"), F.lit(0)).cast("int").alias("n_values"))


ATTRIBUTE_FOLD_LONG_SQL = f"""
WITH {SQL_CURRENT},
e AS (SELECT accession, unnest(map_keys(characteristics)) AS field_name,
             unnest(map_values(characteristics)) AS v FROM s)
SELECT accession, field_name,
  coalesce(array_to_string(list_filter(list_transform(v, lambda x: x.text), lambda x: x IS NOT NULL), ', '), '') AS field_value,
  coalesce(array_to_string(list_filter(list_transform(v, lambda x: x.unit), lambda x: x IS NOT NULL), ', '), '') AS unit,
  coalesce(array_to_string(list_filter(list_transform(v, lambda x: x.ontologyTerms[1]), lambda x: x IS NOT NULL), ', '), '') AS ontology_term,
  coalesce(len(v), 0)::INTEGER AS n_values
FROM e
"""

COORDINATE = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def parse_coordinate(text):
    """A coordinate text (spaces trimmed) as a double, else null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(COORDINATE), trimmed.try_cast("double"))


def coordinate_validation(spark: SparkSession, root: str) -> DataFrame:
    """Parse and check sample coordinates."""
    has_any = (A.values_of(S.LATITUDE_KEY).isNotNull() | A.values_of(S.LONGITUDE_KEY).isNotNull())
    samples = readable(spark, root, "first_lat", "first_lon", extra={"has_any": has_any})
    lat, lon = F.col("first_lat"), F.col("first_lon")
    plat, plon = parse_coordinate(lat), parse_coordinate(lon)
    status = (F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
              .when((F.lower(lat) == "not collected") | (F.lower(lon) == "not collected"),
                    F.lit("not_collected"))
              .when(plat.isNull() | plon.isNull(), F.lit("unparseable"))
              .when(~(plat.between(-90, 90) & plon.between(-180, 180)), F.lit("out_of_range"))
              .otherwise(F.lit("ok")))
    return (samples.filter("has_any")
            .select("accession", lat.alias("lat_text"), lon.alias("lon_text"),
                    plat.alias("lat"), plon.alias("lon"), status.alias("status")))


def geo_grid_density(spark: SparkSession, root: str) -> DataFrame:
    """Specimens and species per one-degree cell from valid coordinates."""
    sp = specimens(spark, root, "first_lat", "first_lon", with_taxon=False)
    lat, lon = parse_coordinate(F.col("first_lat")), parse_coordinate(F.col("first_lon"))
    valid = sp.select("taxId", lat.alias("lat"), lon.alias("lon")).filter(
        F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    return (valid.groupBy(F.floor("lat").cast("int").alias("cell_lat"),
                          F.floor("lon").cast("int").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("n_specimens"),
                 F.countDistinct("taxId").alias("n_species")))


def sample_provenance_edges(spark: SparkSession, root: str) -> DataFrame:
    """Every provenance link a readable sample declares, with whether its
    target is itself a readable sample."""
    links = F.concat(
        F.transform(F.coalesce(A.all_texts(S.DERIVED_FROM_KEY), F.array().cast("array<string>")),
                    lambda t, i: F.struct(F.lit("derived from").alias("link_type"),
                                          i.alias("position"), t.alias("target"))),
        F.transform(F.coalesce(A.all_texts(S.SYMBIONT_OF_KEY), F.array().cast("array<string>")),
                    lambda t, i: F.struct(F.lit("symbiont of").alias("link_type"),
                                          i.alias("position"), t.alias("target"))))
    samples = readable(spark, root, extra={"links": links})
    edges = samples.select("accession", F.explode("links").alias("l")).select(
        "accession", "l.link_type", F.col("l.position").cast("int").alias("position"), "l.target")
    targets = samples.select(F.col("accession").alias("target"), F.lit(True).alias("hit"))
    return (edges.join(targets, "target", "left")
            .select("accession", "link_type", "position", "target",
                    F.coalesce("hit", F.lit(False)).alias("target_readable")))


def common_name_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Common name of every organism name used by a readable sample."""
    names = (readable(spark, root, "organism").select("organism")
             .filter(F.col("organism").isNotNull() & (F.col("organism") != "")).distinct())
    return CU.with_common_name(names, load(spark, root, TB.COMMON_NAMES), spread_by="organism")


COMMON_NAME_RESOLUTION_SQL = f"""
WITH {SQL_CURRENT},
n AS (SELECT DISTINCT {sql_fold('organism')} AS organism FROM s),
h AS (SELECT scientific_name, arg_min_null(commonName, hit_rank) AS cn FROM common_names GROUP BY 1)
SELECT organism, coalesce(h.cn, 'Not specified') AS common_name
FROM n LEFT JOIN h ON h.scientific_name = n.organism
WHERE organism IS NOT NULL AND organism <> ''
"""


def warehouse_sample_records(spark: SparkSession, root: str) -> DataFrame:
    """Flat warehouse records of specimens, symbionts and metagenomes."""
    samples = readable(spark, root, "role", "organism", "organism_ontology", "sex",
                       "organism_part", "tolid", "lat", "lon", "locality").filter(
        F.col("role") != S.ERROR)
    counted = R.with_record_counts(
        samples, load(spark, root, TB.READ_RUNS, "sample_accession", "run_accession"),
        load(spark, root, TB.ASSEMBLIES, "sample_accession", "accession"))
    named = CU.with_common_name(counted, load(spark, root, TB.COMMON_NAMES))
    return named.select(
        "accession", "role", "organism",
        F.coalesce("organism_ontology", F.lit("")).alias("organism_ontology"),
        "common_name", "sex", "organism_part", "tolid", "lat", "lon", "locality",
        SM.tracking_status(F.col("n_runs"), F.col("n_assemblies")).alias("tracking_status"))


def specimen_table(spark: SparkSession, root: str, include_data: bool = False) -> DataFrame:
    """The specimen table in its declared shape (run, assembly and analysis
    arrays are empty unless ``include_data``)."""
    samples = specimens(spark, root, "characteristics", "relationships", with_taxon=False)
    runs = load(spark, root, TB.READ_RUNS)
    asm = load(spark, root, TB.ASSEMBLIES)
    counted = R.with_record_counts(samples, runs.select("sample_accession", "run_accession"),
                                   asm.select("sample_accession", "accession"))
    out = counted.select(
        F.col("accession").alias("biosample_id"),
        SM.tracking_status(F.col("n_runs"), F.col("n_assemblies")).alias("tracking_status"),
        A.attribute_entries().alias("characteristics"),
        F.when(F.size("relationships") > 0, F.col("relationships")).alias("relationships"))
    empty = {name: F.array().cast(S.SPECIMEN_TABLE_TYPE[name].dataType)
             for name in ("experiments", "assemblies", "analyses")}
    out = out.select("*", *[c.alias(n) for n, c in empty.items()])
    if include_data:
        from taxaflow.operators import harvest as H

        attached = H.records_by_sample(
            runs, asm, load(spark, root, TB.ANALYSES), key="sample_accession")
        out = (out.drop("experiments", "assemblies", "analyses")
               .join(attached.withColumnRenamed("sample_accession", "biosample_id"),
                     "biosample_id", "left")
               .select("biosample_id", "tracking_status", "characteristics", "relationships",
                       *[F.coalesce(n, e).alias(n) for n, e in empty.items()]))
    return out


def specimen_table_load(spark: SparkSession, root: str) -> DataFrame:
    """One row per specimen with status, folded attributes and relationships."""
    return specimen_table(spark, root).select(
        "biosample_id", "tracking_status", "characteristics", "relationships")


def taxid_name_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Specimens whose organism name differs from the taxonomy's name."""
    from taxaflow.operators import taxonomy as TX

    sp = specimens(spark, root, "organism").select("accession", F.col("taxId").alias("tax_id"),
                                                   "organism")
    names = TX.parse_taxon_documents(load(spark, root, TB.TAXON_XML)).select(
        "tax_id", F.col("taxon_name").alias("archive_name"))
    joined = sp.join(names, "tax_id", "left")
    org, arc = F.col("organism"), F.col("archive_name")
    kind = (F.when(arc.isNull(), F.lit("no_archive_taxon"))
            .when(org.isNull(), F.lit("no_organism"))
            .when(F.lower(F.trim(org)) == F.lower(F.trim(arc)), F.lit("case_or_space"))
            .otherwise(F.lit("different")))
    return (joined.filter(~org.eqNullSafe(arc))
            .select("accession", "tax_id", "organism", "archive_name", kind.alias("kind")))


GEO_GRID_DENSITY_SQL = f"""
WITH {SQL_CURRENT},
c AS (SELECT taxId, trim(characteristics['geographic location (latitude)'][1].text, ' ') AS la,
             trim(characteristics['geographic location (longitude)'][1].text, ' ') AS lo
      FROM s WHERE role = 'specimen'),
p AS (SELECT taxId, la::DOUBLE AS lat, lo::DOUBLE AS lon FROM c
      WHERE regexp_full_match(la, '[+-]?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(lo, '[+-]?[0-9]+(\\.[0-9]+)?'))
SELECT floor(lat)::INTEGER AS cell_lat, floor(lon)::INTEGER AS cell_lon, count(*) AS n_specimens,
       count(DISTINCT taxId) AS n_species
FROM p WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY 1, 2
"""

SAMPLE_PROVENANCE_EDGES_SQL = f"""
WITH {SQL_CURRENT},
e AS (SELECT accession, 'derived from' AS link_type, unnest(range(len(characteristics['sample derived from']))) AS position,
             unnest(characteristics['sample derived from']).text AS target FROM s
      UNION ALL
      SELECT accession, 'symbiont of', unnest(range(len(characteristics['sample symbiont of']))),
             unnest(characteristics['sample symbiont of']).text FROM s)
SELECT e.accession, link_type, position::INTEGER AS position, target,
       target IS NOT NULL AND target IN (SELECT accession FROM s) AS target_readable
FROM e
"""


COORDINATE_VALIDATION_SQL = f"""
WITH {SQL_CURRENT},
c AS (SELECT accession, characteristics['geographic location (latitude)'][1].text AS lat_text,
             characteristics['geographic location (longitude)'][1].text AS lon_text
      FROM s WHERE characteristics['geographic location (latitude)'] IS NOT NULL
                OR characteristics['geographic location (longitude)'] IS NOT NULL),
p AS (SELECT *, CASE WHEN regexp_full_match(trim(lat_text, ' '), '[+-]?[0-9]+(\\.[0-9]+)?')
                     THEN trim(lat_text, ' ')::DOUBLE END AS lat,
                CASE WHEN regexp_full_match(trim(lon_text, ' '), '[+-]?[0-9]+(\\.[0-9]+)?')
                     THEN trim(lon_text, ' ')::DOUBLE END AS lon FROM c)
SELECT accession, lat_text, lon_text, lat, lon,
       CASE WHEN lat_text IS NULL OR lon_text IS NULL THEN 'missing'
            WHEN lower(lat_text) = 'not collected' OR lower(lon_text) = 'not collected' THEN 'not_collected'
            WHEN lat IS NULL OR lon IS NULL THEN 'unparseable'
            WHEN NOT (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) THEN 'out_of_range'
            ELSE 'ok' END AS status
FROM p
"""

WAREHOUSE_SAMPLE_RECORDS_SQL = f"""
WITH {SQL_CURRENT},
w AS (SELECT accession, role,
        CASE WHEN characteristics['organism'] IS NOT NULL THEN {sql_fold('organism')} END AS organism,
        coalesce(array_to_string(list_filter(list_transform(characteristics['organism'],
                 lambda x: x.ontologyTerms[1]), lambda x: x IS NOT NULL), ', '), '') AS organism_ontology,
        CASE WHEN characteristics['sex'] IS NOT NULL THEN {sql_fold('sex')} END AS sex,
        CASE WHEN characteristics['organism part'] IS NOT NULL THEN {sql_fold('organism part')} END AS organism_part,
        CASE WHEN characteristics['tolid'] IS NOT NULL THEN {sql_fold('tolid')} END AS tolid,
        CASE WHEN characteristics['geographic location (latitude)'] IS NOT NULL
             THEN {sql_fold('geographic location (latitude)')} END AS lat,
        CASE WHEN characteristics['geographic location (longitude)'] IS NOT NULL
             THEN {sql_fold('geographic location (longitude)')} END AS lon,
        CASE WHEN characteristics['geographic location (region and locality)'] IS NOT NULL
             THEN {sql_fold('geographic location (region and locality)')} END AS locality
      FROM s WHERE role <> 'error'),
h AS (SELECT scientific_name, arg_min_null(commonName, hit_rank) AS cn FROM common_names GROUP BY 1)
SELECT accession, role, organism, organism_ontology,
       CASE WHEN organism IS NULL OR organism = '' THEN NULL ELSE coalesce(h.cn, 'Not specified') END AS common_name,
       sex, organism_part, tolid, lat, lon, locality,
       CASE WHEN accession IN (SELECT sample_accession FROM read_runs) THEN 'Raw Data - Submitted'
            WHEN accession IN (SELECT sample_accession FROM genome_assemblies) THEN 'Assemblies - Submitted'
            ELSE 'Submitted to BioSamples' END AS tracking_status
FROM w LEFT JOIN h ON h.scientific_name = w.organism
"""


def sample_attribute_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each readable re-submission of a sample changed: attributes added,
    removed or altered since the version before, by arrival order."""
    versions = (load(spark, root, TB.SAMPLE_REGISTRY, "accession", "seq", "status", "characteristics")
                .filter(F.col("status") == 200).dropDuplicates(["accession", "seq"]))
    before = F.lag("characteristics").over(Window.partitionBy("accession").orderBy("seq"))
    pairs = (versions.select("accession", "seq", F.col("characteristics").alias("new"), before.alias("old"))
             .filter(F.col("old").isNotNull()))
    keys = F.explode(F.array_union(F.map_keys("new"), F.map_keys("old")))
    rows = (pairs.select("accession", "seq", "new", "old", keys.alias("attribute"))
            .select("accession", "seq", "attribute",
                    F.map_contains_key("old", F.col("attribute")).alias("was"),
                    F.map_contains_key("new", F.col("attribute")).alias("is"),
                    F.try_element_at("old", F.col("attribute")).alias("old"),
                    F.try_element_at("new", F.col("attribute")).alias("new")))
    change = (F.when(~F.col("was"), F.lit("added")).when(~F.col("is"), F.lit("removed"))
              .when(~F.col("old").eqNullSafe(F.col("new")), F.lit("changed")))
    return rows.select("accession", "seq", "attribute", change.alias("change"),
                       F.array_join("old.text", ", ").alias("old_value"),
                       F.array_join("new.text", ", ").alias("new_value")).filter(F.col("change").isNotNull())
