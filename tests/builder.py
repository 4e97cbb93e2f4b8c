"""Build small table folders from hand-written rows for edge-case tests.

Column types are taken from the sf0.001 tables so that the built folders
look exactly like real inputs; tables a test does not mention are written
empty.
"""

from __future__ import annotations

import os
import tempfile

TABLES = ("biosamples", "read_runs", "genome_assemblies", "seq_analyses", "study_registry",
          "taxon_xml", "common_names", "portal_overrides", "portal_species", "experiment_xml",
          "assembly_xml", "annotation_lines")


def attrs(**values) -> dict:
    """An attribute bag from keyword values: a string, a list of strings, or a
    list of value dicts.  Underscores in names stand for spaces."""
    bag = {}
    for key, v in values.items():
        name = {"ENA_CHECKLIST": "ENA-CHECKLIST"}.get(key, key.replace("_", " "))
        items = v if isinstance(v, list) else [v]
        bag[name] = [x if isinstance(x, dict) else {"text": x, "unit": None, "ontologyTerms": None}
                     for x in items]
    return bag


def sample(accession, tax_id=None, seq=0, status=200, relationships=None, **values) -> dict:
    import datetime as dt

    return {"accession": accession, "taxId": tax_id, "characteristics": attrs(**values),
            "relationships": relationships, "status": status, "seq": seq,
            "updated_at": dt.datetime(2024, 1, 1) + dt.timedelta(days=seq)}


def run(sample_accession, run_accession, study_id="S1", **fields) -> dict:
    row = {"study_id": study_id, "sample_accession": sample_accession, "run_accession": run_accession,
           "experiment_accession": "X" + run_accession, "read_count": "10", "base_count": "100",
           "first_public": "2024-01-02", "library_strategy": "WGS", "instrument_platform": "ILLUMINA"}
    row.update(fields)
    return row


def assembly(sample_accession, accession, study_id="S1", **fields) -> dict:
    row = {"study_id": study_id, "sample_accession": sample_accession, "accession": accession,
           "description": "d", "last_updated": "2024-02-03", "study_accession": "P1"}
    row.update(fields)
    return row


def build(spark, reference_root: str, **tables) -> str:
    """Write the given tables (lists of dicts) to a new folder; return it."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in TABLES:
        schema = spark.read.parquet(os.path.join(reference_root, f"{name}.parquet")).schema
        data = []
        for row in tables.get(name, []):
            data.append(tuple(row.get(f.name, "" if f.dataType.simpleString() == "string"
                                      and name in ("read_runs", "genome_assemblies", "seq_analyses")
                                      else None) for f in schema.fields))
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
