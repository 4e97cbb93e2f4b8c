"""The rollup's nested records and tables against the plain-Python model."""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict

import pytest

from taxaflow.plans import species
from tests import model as M
from tests.builder import run, sample
from tests.oracle import normalised


@pytest.fixture(params=["odd", "sf0.01"])
def root(request):
    from tests.conftest import data_root

    return os.path.join(data_root(), request.param)


class Expected:
    """Members, representative organisms and lineages of a table folder."""

    def __init__(self, root: str):
        self.samples = M.current(root)
        self.keys, self.species = M.member_keys(self.samples), M.species_ids(self.samples)
        lineages = {r["tax_id"]: M.lineage(r["xml"]) for r in M.rows(root, "taxon_xml")}
        self.listed = {t for t in self.species if lineages.get(t) is not None}
        self.members = defaultdict(list)
        for accession, (role, key) in sorted(self.keys.items()):
            if key in self.species:
                self.members[key].append((role, accession))

    def organism(self, accession: str):
        return M.fold(self.samples[accession]["characteristics"], "organism")

    def name(self, tax_id: int):
        return self.organism(next(a for role, a in self.members[tax_id] if role == "specimen"))


def same(df, columns, expected):
    assert normalised(df.select(*columns).collect()) == normalised(expected)


def curated(doc: dict) -> tuple:
    notes, goat = doc.get("genome_notes") or [], doc.get("goat_info", {})
    files = [(a.get("accession"), sorted(a["annotation"].items()) if a.get("annotation") is not None else None)
             for a in doc.get("annotation") or []]
    return (files or None, [(n.get("id"), n.get("title")) for n in notes],
            None if goat is None else (goat.get("genome_size"), goat.get("ploidy")))


FIELDS = ["annotation", "genome_notes", "goat_info"]


def test_curated_fields_are_typed(spark, root):
    e = Expected(root)
    docs = {r["organism"]: M.readable_doc(r["doc"]) or {} for r in M.rows(root, "portal_overrides")}
    same(species.structured_curated_fields(spark, root), ["tax_id", "organism", *FIELDS],
         [(t, e.name(t), *curated(docs.get(e.name(t), {}))) for t in e.listed])


# Made-up curated documents: every field absent, null, empty and filled.
DOCUMENTS = {
    "Aa absens": "{}", "Bb nullus": '{"annotation": null, "genome_notes": null, "goat_info": null, "nbnatlas": null}',
    "Cc vacuus": '{"annotation": [], "genome_notes": [], "goat_info": {}}', "Dd fractus": '{"annotation": [',
    "Ee plenus": '{"annotation": [{"accession": "G1", "annotation": {"b": "u2", "a": "u1"}}, {"accession": "G2"}],'
                 ' "genome_notes": [{"title": "t"}], "goat_info": {"genome_size": 5000000000}, "commonName": null}'}
