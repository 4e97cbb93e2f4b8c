"""Incremental maintenance of the specimen table and the species status
table from batches of registry versions and archive records.

State is kept as append-only logs, one folder per batch:

* sample versions (slim: seq, status, role, taxId, organism); the current
  version of an accession is its highest seq over all batches;
* record presence: which samples have runs or assemblies.

Both merges are order-free (maximum seq, set union), so the state after
all batches does not depend on how rows were split, and re-applying a
batch changes nothing.  After each batch only the affected keys are
recomputed and merged into the output table, which is an upsert log:
each batch writes upserts and deletes for the keys it touched, and the
table is the latest entry per key whose operation is not a delete.  A
commit marker per batch lets a restarted run skip batches already done.

Every few batches each log gets a snapshot, which holds only the current
entry of each key.  A batch reads the last snapshot and the changes since, so
its cost follows the size of the tables and not the length of their history.
Batches carry ascending numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxaflow import schemas as S
from taxaflow.operators import curation as CU
from taxaflow.operators import samples as SM
from taxaflow.session import fresh_dir
from taxaflow.sources import tables as TB
from taxaflow.streaming.common import read_written

VERSION_TYPE = T.StructType([
    T.StructField("accession", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("status", T.IntegerType()), T.StructField("role", T.StringType()),
    T.StructField("taxId", T.LongType()), T.StructField("organism", T.StringType())])
RECORD_TYPE = T.StructType([T.StructField("sample_accession", T.StringType()),
                            T.StructField("kind", T.StringType())])


COMPACT_EVERY = 10


class ChangeLog:
    """Changes by batch in ``folder``, and snapshots of their outcome."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.schema = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])

    def write(self, batch_id: int, changes: DataFrame) -> DataFrame:
        """Replaces the changes of a batch; returns them as written."""
        path = f"{self.folder}/batch={batch_id}"
        changes.select(*self.schema.names[:-1]).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def read(self, up_to: int | None = None) -> DataFrame:
        """The last snapshot and all later changes, with their ``batch``, as of
        batch ``up_to`` (default: the last one)."""
        changes = read_written(self.spark, self.folder, self.schema)
        finished = read_written(self.spark, f"{self.folder}/_finished", T.StructType([self.schema["batch"]]))
        if up_to is not None:
            changes, finished = (df.filter(F.col("batch") <= up_to) for df in (changes, finished))
        last = finished.agg(F.max("batch")).first()[0]
        if last is None:
            return changes
        snapshot = self.spark.read.schema(self.schema).parquet(f"{self.folder}/_snapshots/{last}")
        return changes.filter(F.col("batch") > last).unionByName(snapshot)

    def compact(self, batch_id: int, current: DataFrame) -> None:
        """Makes ``current`` the outcome of all batches up to this one.  It
        counts once it is written in full."""
        rows = current.withColumn("batch", F.lit(batch_id).cast("long"))
        rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.folder}/_snapshots/{batch_id}")
        self.spark.range(1).write.mode("overwrite").parquet(f"{self.folder}/_finished/batch={batch_id}")


class RegistryState:
    """Logs of sample versions and of which samples have records."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.versions = ChangeLog(spark, f"{self.folder}/versions", VERSION_TYPE)
        self.records = ChangeLog(spark, f"{self.folder}/records", RECORD_TYPE)

    def committed(self, batch_id: int) -> bool:
        marker = T.StructType([T.StructField("id", T.LongType())])
        return not read_written(self.spark, f"{self.folder}/_commits/batch={batch_id}", marker).isEmpty()

    def commit(self, batch_id: int) -> None:
        self.spark.range(1).write.mode("overwrite").parquet(f"{self.folder}/_commits/batch={batch_id}")

    def add(self, batch_id: int, biosamples: DataFrame, runs: DataFrame, assemblies: DataFrame) -> DataFrame:
        """Store a batch; return the accessions it touches."""
        versions = self.versions.write(
            batch_id, SM.current_samples(biosamples, ["role", "taxId", "organism"], readable_only=False))
        records = self.records.write(batch_id, (
            runs.select("sample_accession", F.lit("run").alias("kind"))
            .unionByName(assemblies.select("sample_accession", F.lit("assembly").alias("kind")))
            .filter(F.col("sample_accession") != "").distinct()))
        return (versions.select("accession")
                .unionByName(records.select(F.col("sample_accession").alias("accession")))
                .distinct())

    def compact(self, batch_id: int) -> None:
        self.versions.compact(batch_id, self.samples(up_to=batch_id))
        self.records.compact(batch_id, self.records.read(batch_id).select("sample_accession", "kind").distinct())

    def samples(self, up_to: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """Current version of every accession (all statuses), or only of the
        accessions in ``only`` (which are selected before the reduction, so
        only their versions are shuffled)."""
        log = self.versions.read(up_to)
        if only is not None:
            log = log.join(only.select("accession"), "accession", "left_semi")
        carried = [c for c in VERSION_TYPE.fieldNames() if c != "accession"]
        return (log.groupBy("accession").agg(F.max_by(F.struct(*carried), F.col("seq")).alias("v"))
                .select("accession", *[F.col(f"v.{c}").alias(c) for c in carried]))

    def record_flags(self, up_to: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """``accession, has_runs, has_assemblies`` for samples with records
        (optionally only for the accessions in ``only``)."""
        log = self.records.read(up_to)
        if only is not None:
            log = log.join(only.select(F.col("accession").alias("sample_accession")), "sample_accession",
                           "left_semi")
        return (log.groupBy(F.col("sample_accession").alias("accession"))
                .agg(F.max(F.col("kind") == "run").alias("has_runs"),
                     F.max(F.col("kind") == "assembly").alias("has_assemblies")))


class UpsertTable:
    """A keyed table stored as a log of per-batch upserts and deletes."""

    def __init__(self, spark: SparkSession, folder: str, key: str, schema: T.StructType):
        self.key, self.schema = key, schema
        self.log = ChangeLog(spark, folder, T.StructType([*schema.fields, T.StructField("deleted", T.BooleanType())]))

    def merge(self, batch_id: int, upserts: DataFrame, deletes: DataFrame) -> None:
        gone = deletes.select(self.key).join(upserts.select(self.key), self.key, "left_anti")
        self.log.write(batch_id, upserts.withColumn("deleted", F.lit(False)).unionByName(
            gone.withColumn("deleted", F.lit(True)), allowMissingColumns=True))

    def compact(self, batch_id: int) -> None:
        self.log.compact(batch_id, self.read().withColumn("deleted", F.lit(False)))

    def read(self) -> DataFrame:
        others = [c for c in self.schema.fieldNames() if c != self.key]
        latest = (self.log.read().groupBy(self.key)
                  .agg(F.max_by(F.struct(*others, "deleted"), F.col("batch")).alias("v")))
        return (latest.filter(~F.col("v.deleted"))
                .select(self.key, *[F.col(f"v.{c}").alias(c) for c in others]))


SPECIMEN_UPSERT_TYPE = T.StructType([
    T.StructField("biosample_id", T.StringType()), T.StructField("version_seq", T.LongType()),
    T.StructField("tracking_status", T.StringType())])
SPECIES_STATUS_TYPE = T.StructType([
    T.StructField("tax_id", T.LongType()), T.StructField("current_status", T.StringType())])


def _is_specimen(df: DataFrame):
    """Current readable specimen rows of a state frame."""
    return (F.col("status") == 200) & (F.col("role") == S.SPECIMEN)


class _Merger:
    """What both merges share: the end of a batch."""

    state: RegistryState
    table: UpsertTable
    compact_every: int

    def finish(self, batch_id: int) -> None:
        self.state.commit(batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.state.compact(batch_id)
            self.table.compact(batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class SpecimenTableMerger(_Merger):
    """Keeps the specimen table current batch by batch."""

    def __init__(self, spark: SparkSession, folder: str, compact_every: int = COMPACT_EVERY):
        self.compact_every = compact_every
        self.state = RegistryState(spark, f"{folder}/state")
        self.table = UpsertTable(spark, f"{folder}/table", "biosample_id", SPECIMEN_UPSERT_TYPE)

    def apply(self, batch_id: int, biosamples: DataFrame, runs: DataFrame, assemblies: DataFrame) -> None:
        if self.state.committed(batch_id):
            return
        touched = self.state.add(batch_id, biosamples, runs, assemblies)
        current = self.state.samples(up_to=batch_id, only=touched)
        flags = self.state.record_flags(up_to=batch_id, only=touched)
        rows = current.join(flags, "accession", "left")
        specimens = rows.filter(_is_specimen(rows)).select(
            F.col("accession").alias("biosample_id"), F.col("seq").alias("version_seq"),
            SM.tracking_status(F.col("has_runs").cast("int"), F.col("has_assemblies").cast("int"))
            .alias("tracking_status"))
        self.table.merge(batch_id, specimens, touched.select(F.col("accession").alias("biosample_id")))
        self.finish(batch_id)


class SpeciesStatusMerger(_Merger):
    """Keeps the species status table current, recomputing only the species
    a batch affects."""

    def __init__(self, spark: SparkSession, folder: str, portal_overrides: DataFrame,
                 compact_every: int = COMPACT_EVERY):
        self.compact_every = compact_every
        self.state = RegistryState(spark, f"{folder}/state")
        self.table = UpsertTable(spark, f"{folder}/table", "tax_id", SPECIES_STATUS_TYPE)
        self.annotated = CU.annotated_organisms(portal_overrides)

    def apply(self, batch_id: int, biosamples: DataFrame, runs: DataFrame, assemblies: DataFrame) -> None:
        if self.state.committed(batch_id):
            return
        touched = self.state.add(batch_id, biosamples, runs, assemblies)
        before = self.state.samples(up_to=batch_id - 1, only=touched)
        after_touched = self.state.samples(up_to=batch_id, only=touched)
        affected = (before.select("taxId").unionByName(after_touched.select("taxId"))
                    .filter(F.col("taxId").isNotNull()).distinct())
        # Accessions with an affected taxon in the last snapshot or since; only
        # they can be current specimens of an affected species.
        candidates = self.state.versions.read(batch_id).join(affected, "taxId", "left_semi").select("accession").distinct()
        after = self.state.samples(up_to=batch_id, only=candidates)
        specimens = (after.filter(_is_specimen(after) & F.col("taxId").isNotNull())
                     .join(affected, "taxId", "left_semi")
                     .join(self.state.record_flags(up_to=batch_id, only=candidates), "accession", "left"))
        per_species = (specimens.groupBy(F.col("taxId").alias("tax_id"))
                       .agg(F.min(F.struct("accession", "organism")).getField("organism").alias("organism"),
                            F.max(F.coalesce("has_runs", F.lit(False))).alias("has_runs"),
                            F.max(F.coalesce("has_assemblies", F.lit(False))).alias("has_assemblies")))
        status = (per_species.join(self.annotated.select("organism", F.lit(True).alias("annotated")),
                                   "organism", "left")
                  .select("tax_id", SM.species_status(F.col("annotated"), F.col("has_assemblies"),
                                                      F.col("has_runs")).alias("current_status")))
        self.table.merge(batch_id, status, affected.select(F.col("taxId").alias("tax_id")))
        self.finish(batch_id)


def _tables(spark: SparkSession, root: str):
    return (TB.read_table(spark, root, TB.SAMPLE_REGISTRY), TB.read_table(spark, root, TB.READ_RUNS),
            TB.read_table(spark, root, TB.ASSEMBLIES))


def specimen_table_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The specimen table merged from the registry and archive tables
    (here arriving as one batch)."""
    merger = SpecimenTableMerger(spark, fresh_dir(spark, "specimen-upsert"))
    merger.apply(0, *_tables(spark, root))
    return merger.read()


def species_status_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The species status table refreshed from the registry and archive
    tables (here arriving as one batch)."""
    merger = SpeciesStatusMerger(spark, fresh_dir(spark, "species-status"),
                                 TB.read_table(spark, root, TB.PORTAL_OVERRIDES))
    merger.apply(0, *_tables(spark, root))
    return merger.read()


def incremental_log_compaction(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """What compaction saves: per log of the specimen table, how many changes
    its history has and how many rows the next batch has to read.

    The registry arrives in the order of ``seq`` and archive records by their
    sample, in ``batches`` parts; a snapshot follows every second one."""
    registry, runs, assemblies = _tables(spark, root)
    first, last = registry.agg(F.min("seq"), F.max("seq")).first()
    merger = SpecimenTableMerger(spark, fresh_dir(spark, "compacted"), compact_every=2)
    arrival = F.floor((F.col("seq") - F.lit(first)) * batches / F.lit((last or 0) - (first or 0) + 1))
    part = F.pmod(F.xxhash64("sample_accession"), F.lit(batches))
    for batch_id in range(batches):
        merger.apply(batch_id, registry.filter(arrival == batch_id), runs.filter(part == batch_id),
                     assemblies.filter(part == batch_id))
    logs = {"sample versions": merger.state.versions, "records": merger.state.records, "specimen table": merger.table.log}
    rows = [rows.select(F.lit(name).alias("log"), F.lit(read).alias("read")) for name, log in logs.items()
            for read, rows in ((0, read_written(spark, log.folder, log.schema)), (1, log.read()))]
    return reduce(DataFrame.union, rows).groupBy("log").agg(
        F.sum(1 - F.col("read")).alias("n_changes"), F.sum("read").alias("n_read"))


SPECIMEN_TABLE_UPSERT_SQL = """
WITH cur AS (SELECT * FROM biosamples
             QUALIFY row_number() OVER (PARTITION BY accession ORDER BY seq DESC) = 1)
SELECT accession AS biosample_id, seq AS version_seq,
       CASE WHEN accession IN (SELECT sample_accession FROM read_runs) THEN 'Raw Data - Submitted'
            WHEN accession IN (SELECT sample_accession FROM genome_assemblies) THEN 'Assemblies - Submitted'
            ELSE 'Submitted to BioSamples' END AS tracking_status
FROM cur
WHERE status = 200 AND characteristics['ENA-CHECKLIST'][1].text = 'ERC000053'
  AND coalesce(characteristics['symbiont'][1].text, '') <> 'Y'
"""

SPECIES_STATUS_INCREMENTAL_SQL = """
WITH cur AS (SELECT * FROM biosamples
             QUALIFY row_number() OVER (PARTITION BY accession ORDER BY seq DESC) = 1),
sp AS (SELECT accession, taxId,
              CASE WHEN characteristics['organism'] IS NOT NULL THEN
                array_to_string(list_filter(list_transform(characteristics['organism'], lambda x: x.text),
                                            lambda x: x IS NOT NULL), ', ') END AS organism
       FROM cur WHERE status = 200 AND taxId IS NOT NULL
         AND characteristics['ENA-CHECKLIST'][1].text = 'ERC000053'
         AND coalesce(characteristics['symbiont'][1].text, '') <> 'Y'),
g AS (SELECT taxId AS tax_id, arg_min_null(organism, accession) AS organism,
             bool_or(accession IN (SELECT sample_accession FROM genome_assemblies)) AS has_asm,
             bool_or(accession IN (SELECT sample_accession FROM read_runs)) AS has_runs
      FROM sp GROUP BY taxId),
o AS (SELECT organism FROM portal_overrides
      WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
        AND json_type(doc, '$.annotation') = 'ARRAY' AND json_array_length(doc, '$.annotation') > 0)
SELECT tax_id, CASE WHEN o.organism IS NOT NULL THEN 'Annotation Complete'
                    WHEN has_asm THEN 'Assemblies - Submitted'
                    WHEN has_runs THEN 'Raw Data - Submitted'
                    ELSE 'Submitted to BioSamples' END AS current_status
FROM g LEFT JOIN o ON o.organism = g.organism
"""
