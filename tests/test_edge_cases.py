"""Hand-built edge cases for routing, folding, hosts, taxonomy, curation,
annotation parsing, harvest backfill and document extraction."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from taxaflow.functions import attributes as A
from taxaflow.plans import annotations, links, samples, species
from tests.builder import assembly, attrs, build, run, sample

SPEC = "ERC000053"
META = "ERC000013"


@pytest.fixture(scope="module")
def ref_root():
    from tests.conftest import data_root

    return os.path.join(data_root(), "sf0.001")


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_routing_and_checklist_errors(spark, ref_root):
    root = build(spark, ref_root, biosamples=[
        sample("A1", 1, ENA_CHECKLIST=SPEC, symbiont="Y"),
        sample("A2", 1, ENA_CHECKLIST=SPEC, symbiont="y"),
        sample("A3", 1, ENA_CHECKLIST=SPEC),
        sample("A4", 1, ENA_CHECKLIST="OTHER"),
        sample("A5", 1, organism="x"),
        sample("A6", 1, ENA_CHECKLIST=" ERC000053"),
        sample("A7", 1, ENA_CHECKLIST=META),
        sample("A8", 1, seq=1, status=403, ENA_CHECKLIST=SPEC),
        sample("A8", 1, seq=0, status=200, ENA_CHECKLIST=SPEC),
    ])
    roles = as_dict(samples.sample_classification(spark, root), "accession", "role")
    assert roles == {"A1": "symbiont", "A2": "specimen", "A3": "specimen", "A4": "error",
                     "A5": "error", "A6": "error", "A7": "metagenome"}
    errors = as_dict(samples.checklist_error_table(spark, root), "biosample_id", "checklist")
    assert errors == {"A4": "OTHER", "A5": "Wasn't found", "A6": " ERC000053"}


def test_attribute_folding(spark):
    bag = attrs(x=[{"text": "a", "unit": None, "ontologyTerms": None},
                   {"text": "b", "unit": "m", "ontologyTerms": ["o1", "o2"]}],
                y=[{"text": "c", "unit": None, "ontologyTerms": []}])
    df = spark.createDataFrame([(bag,)], "characteristics map<string,array<struct<text:string,"
                                         "unit:string,ontologyTerms:array<string>>>>")
    row = df.select(A.fold("x").alias("t"), A.fold_units_of(A.values_of("x")).alias("u"),
                    A.fold_first_terms_of(A.values_of("x")).alias("o"), A.fold("y").alias("t2"),
                    A.fold_units_of(A.values_of("y")).alias("u2"),
                    A.fold_first_terms_of(A.values_of("y")).alias("o2"), A.fold("z").alias("none")).first()
    assert (row.t, row.u, row.o) == ("a, b", "m", "o1")
    assert (row.t2, row.u2, row.o2, row.none) == ("c", "", "", None)


def test_statuses_rank_runs_and_assemblies_differently(spark, ref_root):
    root = build(spark, ref_root,
                 biosamples=[sample("S1", 7, ENA_CHECKLIST=SPEC, organism="Aa bb")],
                 read_runs=[run("S1", "R1")], genome_assemblies=[assembly("S1", "G1")])
    assert as_dict(samples.sample_tracking_status(spark, root), "accession", "tracking_status") == {
        "S1": "Raw Data - Submitted"}
    assert as_dict(species.species_progress_summary(spark, root), "tax_id", "current_status") == {
        7: "Assemblies - Submitted"}


def test_common_names(spark, ref_root):
    root = build(spark, ref_root,
                 biosamples=[sample("S1", 1, ENA_CHECKLIST=SPEC),
                             sample("S2", 2, ENA_CHECKLIST=SPEC, organism="Unknown one"),
                             sample("S3", 3, ENA_CHECKLIST=SPEC, organism="Second hit")],
                 common_names=[{"scientific_name": "Second hit", "hit_rank": 1, "commonName": None},
                               {"scientific_name": "Second hit", "hit_rank": 2, "commonName": "named"}])
    names = as_dict(species.species_geo_list(spark, root), "accession", "common_name")
    assert names == {"S1": None, "S2": "Not specified", "S3": "Not specified"}


def test_tolids_keep_a_null_member(spark, ref_root):
    root = build(spark, ref_root, biosamples=[
        sample("S1", 5, ENA_CHECKLIST=SPEC, tolid="t1"), sample("S2", 5, ENA_CHECKLIST=SPEC, tolid="t1"),
        sample("S3", 5, ENA_CHECKLIST=SPEC)])
    row = species.species_tolids(spark, root).first()
    assert row.tolids == [None, "t1"] and row.n_tolids == 1


LINEAGE = ('<TAXON_SET><taxon scientificName="Sp one" taxId="5"><lineage>'
           '<taxon rank="family" scientificName="First" taxId="50"/>'
           '<taxon rank="clade" scientificName="Ignored" taxId="51"/>'
           '<taxon rank="family" scientificName="Second" taxId="52" commonName="fams"/>'
           '<taxon rank="genus" scientificName="" taxId=""/>'
           '</lineage></taxon></TAXON_SET>')


def test_lineage_pivot_and_errors(spark, ref_root):
    root = build(spark, ref_root, biosamples=[
        sample("S1", 5, ENA_CHECKLIST=SPEC, organism="Sp one"),
        sample("S2", 6, ENA_CHECKLIST=SPEC, organism="Sp two"),
        sample("S3", 7, ENA_CHECKLIST=SPEC, organism="Sp three"),
        sample("S4", 8, ENA_CHECKLIST=SPEC, organism="Sp four")],
        taxon_xml=[{"tax_id": 5, "xml": LINEAGE},
                   {"tax_id": 6, "xml": '<S><taxon scientificName="Sp two"><lineage/></taxon></S>'},
                   {"tax_id": 7, "xml": '<S><taxon scientificName="Sp three"></taxon></S>'},
                   # Made up for the test: a truncated, unparseable document.
                   {"tax_id": 8, "xml": '<S><taxon scientificName="Sp four"><lineage><tax'}])
    pivot = {(r.tax_id, r.rank): (r.scientific_name, r.common_name, r.rank_tax_id)
             for r in species.species_lineage_pivot(spark, root).collect()}
    assert pivot[(5, "family")] == ("Second", "fams", "52")
    assert pivot[(5, "genus")] == ("Other", "Other", None)
    assert pivot[(5, "kingdom")] == ("Other", "Other", None)
    assert len([k for k in pivot if k[0] == 6]) == 33
    assert {k[0] for k in pivot} == {5, 6}
    errors = as_dict(species.phylogenetic_error_table(spark, root), "tax_id", "scientific_name")
    assert errors == {"7": "Sp three", "8": "Sp four"}


def test_curated_overlay_key_presence(spark, ref_root):
    root = build(spark, ref_root, biosamples=[
        sample("S1", 1, ENA_CHECKLIST=SPEC, organism="Nulled"),
        sample("S2", 2, ENA_CHECKLIST=SPEC, organism="Empty doc"),
        sample("S3", 3, ENA_CHECKLIST=SPEC, organism="No notes"),
        sample("S4", 4, ENA_CHECKLIST=SPEC, organism="Broken")],
        common_names=[{"scientific_name": n, "hit_rank": 1, "commonName": "cn"}
                      for n in ("Nulled", "Empty doc", "No notes", "Broken")],
        portal_overrides=[{"organism": "Nulled", "doc": json.dumps({"commonName": None, "goat_info": None})},
                          {"organism": "Empty doc", "doc": "{}"},
                          {"organism": "No notes", "doc": json.dumps({"annotation": [], "show_tolqc": True})},
                          # Made up for the test: a document that is not valid JSON.
                          {"organism": "Broken", "doc": "{not json"}])
    rows = {r.tax_id: r for r in species.curated_overlay(spark, root).collect()}
    assert rows[1].common_name is None and rows[1].goat_info == "null"
    assert rows[2].common_name == "cn" and rows[2].goat_info == "{}" and rows[2].show_tolqc is False
    assert rows[3].annotated is False and rows[3].show_tolqc is True
    assert rows[4].common_name == "cn" and rows[4].common_name_source == "NCBI_taxon"
    status = as_dict(species.species_progress_summary(spark, root), "tax_id", "current_status")
    assert status[3] == "Submitted to BioSamples"


def test_annotation_items(spark, ref_root):
    # Made up for the test: an attribute string with junk and empty items.
    info = 'tag "a"; tag "b"; gene_name "two words"; junk;; exon_number  "3"; gene_id "g1"'
    root = build(spark, ref_root, annotation_lines=[
        {"accession": "GCA1", "record_type": "exon", "info": info},
        {"accession": "GCA1", "record_type": "exon", "info": info}])
    rows = annotations.annotation_table_load(spark, root).collect()
    assert len(rows) == 2
    assert (rows[0].tag, rows[0].gene_name, rows[0].exon_number, rows[0].gene_id) == ("b", None, "3", "g1")
    rejected = annotations.annotation_rejected_items(spark, root).collect()
    assert [r.n_ignored for r in rejected] == [2, 2]
    dedup = annotations.annotation_line_dedup(spark, root).first()
    assert (dedup.n_lines, dedup.n_distinct_lines, dedup.n_repeated) == (2, 1, 1)


def test_analysis_links_keep_every_assembly(spark, ref_root):
    doc = "<S><ASSEMBLY><STUDY_REF><IDENTIFIERS><PRIMARY_ID>{}</PRIMARY_ID></IDENTIFIERS></STUDY_REF></ASSEMBLY></S>"
    root = build(spark, ref_root,
                 portal_species=[{"organism": "O", "assemblies": [{"accession": "G1"}, {"accession": "G2"}],
                                  "metagenomes_assemblies": None, "symbionts_assemblies": []}],
                 assembly_xml=[{"accession": "G1", "xml": doc.format("P1")},
                               {"accession": "G2", "xml": doc.format("P2")}],
                 seq_analyses=[{"study_id": "S", "study_accession": "P1", "sample_accession": "",
                                "analysis_accession": "Z1"},
                               {"study_id": "S", "study_accession": "P2", "sample_accession": "",
                                "analysis_accession": "Z2"}])
    rows = {(r.position, r.assembly_accession, r.analysis_accession)
            for r in links.analysis_links_export(spark, root).collect()}
    assert rows == {(0, "G1", "Z1"), (1, "G2", "Z2")}
    every = links.analysis_link_documents(links.analysis_links_export(spark, root)).first()
    last = links.analysis_link_documents(links.analysis_links_export(spark, root), last_only=True).first()
    assert [list(m.keys())[0] for m in every.assemblies] == ["G1", "G2"]
    assert [list(m.keys())[0] for m in last.assemblies] == ["G2"]
    assert every.metagenomes_assemblies == [] and every.symbionts_assemblies == []


def test_near_duplicates_match_brute_force(spark):
    from taxaflow.operators import similarity as SIM

    sets = {f"S{i}": {f"k{j}=v{(i * j) % 7}" for j in range(10)} for i in range(30)}
    sets["D1"] = set(sets["S3"])
    sets["D2"] = set(list(sets["S3"])[:9]) | {"extra=1"}
    sets["E1"] = set()
    df = spark.createDataFrame([(k, sorted(v)) for k, v in sets.items()], "id string, tokens array<string>")
    got = {(r.id_a, r.id_b): r.jaccard for r in SIM.jaccard_pairs(df, 0.8).collect()}
    exp = {}
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            u = sets[a] | sets[b]
            if u:
                j = len(sets[a] & sets[b]) / len(u)
                if j >= 0.8:
                    exp[(a, b)] = j
    assert got.keys() == exp.keys() and all(abs(got[k] - exp[k]) < 1e-12 for k in exp)
    assert exp


def test_role_suggestions_meet_holdout_accuracy(spark):
    from taxaflow.operators import imputation as IM
    from taxaflow.plans import analytics
    from tests.conftest import data_root

    out = analytics.checklist_role_imputation(spark, os.path.join(data_root(), "sf0.01"))
    assert IM.holdout_accuracy(out) >= 0.9
    assert out.filter(F.col("score").between(0, 1)).count() == out.count()


def test_attribute_changes_compare_neighbouring_readable_versions(spark, ref_root):
    unit = [{"text": "1", "unit": "m", "ontologyTerms": None}]
    root = build(spark, ref_root, biosamples=[
        sample("S1", seq=1, sex="male", habitat="sea", depth="1"), sample("S1", seq=2, status=403, sex="none"),
        sample("S1", seq=3, sex=["male", "female"], depth=unit, tolid="x"),
        sample("S1", seq=3, sex=["male", "female"], depth=unit, tolid="x"), sample("S2", seq=4, sex="male")])
    rows = {tuple(row) for row in samples.sample_attribute_changes(spark, root).collect()}
    assert rows == {("S1", 3, "sex", "changed", "male", "male, female"), ("S1", 3, "habitat", "removed", "sea", None),
                    ("S1", 3, "depth", "changed", "1", "1"), ("S1", 3, "tolid", "added", None, "x")}
