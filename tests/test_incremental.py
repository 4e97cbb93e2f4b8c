"""Streaming restarts, batch splits, re-applied batches and sink round trips."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from taxaflow.streaming import incremental as INC
from taxaflow.streaming import registry, runs
from tests.oracle import normalised


@pytest.fixture(scope="module")
def odd_root():
    from tests.conftest import data_root

    return os.path.join(data_root(), "odd")


def split_into_files(spark, root, name, parts):
    """A landing folder holding the table split into several files."""
    folder = tempfile.mkdtemp(prefix="landing-")
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    pieces = df.randomSplit([1.0] * parts, seed=7)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet", f"batch={i:03d}"))
    return folder, pieces


def test_latest_stream_over_several_files_with_restart(spark, odd_root):
    from taxaflow.plans import samples

    landing, _ = split_into_files(spark, odd_root, "biosamples", 4)
    base = tempfile.mkdtemp(prefix="latest-")
    first = registry.run_registry_latest(spark, landing, f"{base}/t", f"{base}/c", max_files=1)
    again = registry.run_registry_latest(spark, landing, f"{base}/t", f"{base}/c", max_files=1)
    expected = samples.current_sample_versions(spark, odd_root).select(
        "accession", "seq", "status", "taxId", "updated_at")
    assert normalised(again.collect()) == normalised(expected.collect())
    assert normalised(first.collect()) == normalised(again.collect())


def test_daily_counts_do_not_double_count(spark, odd_root):
    landing, _ = split_into_files(spark, odd_root, "biosamples", 3)
    base = tempfile.mkdtemp(prefix="daily-")
    registry.run_registry_daily(spark, landing, f"{base}/s", f"{base}/c", max_files=1)
    got = registry.run_registry_daily(spark, landing, f"{base}/s", f"{base}/c", max_files=1)
    bs = spark.read.parquet(os.path.join(odd_root, "biosamples.parquet"))
    exp = (bs.select("seq", F.to_date("updated_at").alias("day"), "status", "accession").distinct()
           .groupBy("day", "status").agg(F.countDistinct("seq").alias("n_versions"),
                                         F.countDistinct("accession").alias("n_accessions")))
    assert normalised(got.collect()) == normalised(exp.select(*got.columns).collect())


def test_run_arrivals_deduplicate_across_batches(spark, odd_root):
    landing, _ = split_into_files(spark, odd_root, "read_runs", 3)
    base = tempfile.mkdtemp(prefix="arrivals-")
    got = runs.run_run_arrivals(spark, landing, f"{base}/s", f"{base}/c", max_files=1)
    rr = spark.read.parquet(os.path.join(odd_root, "read_runs.parquet"))
    exp = rr.groupBy("study_id").agg(
        F.countDistinct("run_accession").alias("n_runs"),
        F.countDistinct(F.when(F.col("sample_accession") != "", F.col("sample_accession"))).alias("n_samples"),
        F.count(F.lit(1)).alias("n_rows"))
    assert normalised(got.collect()) == normalised(exp.select(*got.columns).collect())


def _tables(spark, root):
    return tuple(spark.read.parquet(os.path.join(root, f"{n}.parquet"))
                 for n in ("biosamples", "read_runs", "genome_assemblies"))


@pytest.mark.parametrize("parts", [1, 3])
def test_specimen_upsert_is_split_independent(spark, odd_root, parts):
    bs, rr, ga = _tables(spark, odd_root)
    whole = INC.SpecimenTableMerger(spark, tempfile.mkdtemp(prefix="whole-"))
    whole.apply(0, bs, rr, ga)
    merger = INC.SpecimenTableMerger(spark, tempfile.mkdtemp(prefix="split-"), compact_every=2)
    splits = [x.randomSplit([1.0] * parts, seed=s) for x, s in ((bs, 1), (rr, 2), (ga, 3))]
    for i in range(parts):
        merger.apply(i, splits[0][i], splits[1][i], splits[2][i])
    merger.apply(parts - 1, splits[0][-1], splits[1][-1], splits[2][-1])
    before = normalised(merger.read().collect())
    merger.apply(parts, splits[0][0], splits[1][0], splits[2][0])
    assert normalised(merger.read().collect()) == before == normalised(whole.read().collect())


def test_species_status_is_split_independent(spark, odd_root):
    bs, rr, ga = _tables(spark, odd_root)
    po = spark.read.parquet(os.path.join(odd_root, "portal_overrides.parquet"))
    whole = INC.SpeciesStatusMerger(spark, tempfile.mkdtemp(prefix="whole-"), po)
    whole.apply(0, bs, rr, ga)
    merger = INC.SpeciesStatusMerger(spark, tempfile.mkdtemp(prefix="split-"), po, compact_every=1)
    splits = [x.randomSplit([1.0, 1.0, 1.0], seed=s) for x, s in ((bs, 4), (rr, 5), (ga, 6))]
    for i in range(3):
        merger.apply(i, splits[0][i], splits[1][i], splits[2][i])
    assert normalised(merger.read().collect()) == normalised(whole.read().collect())


def test_batches_read_snapshots_instead_of_history(spark):
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.LongType())])
    table = INC.UpsertTable(spark, tempfile.mkdtemp(prefix="table-"), "key", schema)
    none = spark.createDataFrame([], schema)
    for batch in range(6):
        table.merge(batch, spark.createDataFrame([("a", batch), (f"b{batch}", batch)], schema),
                    spark.createDataFrame([(f"b{batch - 1}", None)], schema))
        if batch in (1, 4):
            table.compact(batch)
    assert {(r.key, r.value) for r in table.read().collect()} == {("a", 5), ("b5", 5)}
    # The snapshot after batch 4 has two rows, and batch 5 wrote three.
    assert table.log.read().count() == 5
    assert table.log.read(up_to=3).filter("batch <= 1").count() == 2
    table.merge(6, none, spark.createDataFrame([("a", None)], schema))
    assert [r.key for r in table.read().collect()] == ["b5"]


def test_compaction_report_counts_history_and_snapshot(spark, odd_root):
    found = {r.log: r for r in INC.incremental_log_compaction(spark, odd_root).collect()}
    assert set(found) == {"sample versions", "records", "specimen table"}
    specimens = INC.specimen_table_upsert(spark, odd_root).count()
    assert found["specimen table"].n_read == specimens < found["specimen table"].n_changes


@pytest.fixture
def plain_joins(spark):
    """Joins shuffle, and Spark does not split uneven partitions by itself."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_rows_of_a_hot_organism_or_species_are_spread(spark, plain_joins):
    from taxaflow.operators import curation, hosts

    rows = spark.range(5000).selectExpr(
        "concat('S', id) AS accession", "if(id % 5 < 4, 7L, id) AS taxId", "if(id % 5 < 4, 'Aa unus', concat('o', id)) AS organism",
        "'specimen' AS role", "'ERC000053' AS checklist", "CAST(null AS STRING) AS derived_from", "CAST(null AS STRING) AS symbiont_of")
    names = spark.createDataFrame([("Aa unus", 1, "one")], "scientific_name string, hit_rank int, commonName string")
    named = curation.with_common_name(rows, names).filter("common_name = 'one'")
    placed = hosts.placed_members(rows).filter("tax_id = 7")
    for found in (named, placed):
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 4000 and len(sizes) > 1 and max(sizes) < 3500


def test_annotation_stream_matches_batch_load(spark, odd_root):
    from taxaflow.plans import annotations
    from taxaflow.streaming import annotations as stream

    landing, _ = split_into_files(spark, odd_root, "annotation_lines", 3)
    base = tempfile.mkdtemp(prefix="ann-stream-")
    stream.run_annotation_load(spark, landing, f"{base}/t", f"{base}/c", max_files=1)
    got = stream.run_annotation_load(spark, landing, f"{base}/t", f"{base}/c", max_files=1)
    exp = annotations.annotation_table_load(spark, odd_root)
    assert normalised(got.collect()) == normalised(exp.select(*got.columns).collect())


def test_portal_index_pages_unwrap_to_species_rows(spark):
    import json as _json

    from taxaflow.sources import tables

    folder = tempfile.mkdtemp(prefix="portal-")
    pages = [{"results": [{"_source": {"organism": "A", "assemblies": [{"accession": "G1"}],
                                       "metagenomes_assemblies": None, "symbionts_assemblies": []}},
                          {"_source": {"organism": "B"}}]},
             {"results": [{"_source": {"organism": "C", "assemblies": [{"accession": "G2"}, {"accession": "G2"}]}}]}]
    for i, page in enumerate(pages):
        with open(os.path.join(folder, f"page{i}.json"), "w") as fh:
            _json.dump(page, fh)
    rows = {r.organism: r for r in tables.read_portal_index(spark, folder).collect()}
    assert set(rows) == {"A", "B", "C"}
    assert [a.accession for a in rows["C"].assemblies] == ["G2", "G2"]
    assert rows["A"].metagenomes_assemblies is None and rows["B"].assemblies is None
