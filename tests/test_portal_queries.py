"""Portal questions and gene models against the plain-Python model."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest

from taxaflow.plans import annotations
from tests import model as M
from tests.builder import run, sample
from tests.oracle import normalised


@pytest.fixture(params=["odd", "sf0.01"])
def root(request):
    from tests.conftest import data_root

    return os.path.join(data_root(), request.param)


def same(df, columns, expected):
    assert normalised(df.select(*columns).collect()) == normalised(expected)


def test_gene_models(spark, root):
    genes = defaultdict(lambda: defaultdict(lambda: (set(), set())))
    for line in M.rows(root, "annotation_lines"):
        w = M.widen(line["info"])
        if w["gene_id"] is None:
            continue
        transcripts = genes[line["accession"], w["gene_id"]]
        if w["transcript_id"] is None:
            continue
        exons, proteins = transcripts[w["transcript_id"]]
        if line["record_type"] == "exon" and w["exon_id"] is not None:
            number = int(w["exon_number"]) if re.fullmatch("[0-9]{1,9}", w["exon_number"] or "") else None
            exons.add((number is None, number or 0, number, w["exon_id"]))
        if w["protein_id"] is not None:
            proteins.add(w["protein_id"])
    same(annotations.gene_models(spark, root), ["accession", "gene_id", "transcripts"],
         [(*key, [(t, [x[2:] for x in sorted(exons)], sorted(proteins)) for t, (exons, proteins) in sorted(found.items())])
          for key, found in genes.items()])


def withdrawn_impact(samples):
    """``accession: (withdrawn accession, distance)`` from ``(accession, seq, status, parent)`` rows, link by link."""
    current, readable_once = {}, set()
    for accession, seq, status, parent in sorted(samples, key=lambda r: r[1]):
        current[accession] = (status, parent)
        if status == 200:
            readable_once.add(accession)
    found = {}
    for start in current:
        here, distance = start, 0
        while here in current and current[here][0] == 200 and distance <= len(current):
            here, distance = current[here][1], distance + 1
        if here in readable_once and current[here][0] != 200:
            found[start] = (here, distance)
    return found


def parent_of(attributes):
    key = "sample derived from" if attributes.get("sample derived from") is not None else "sample symbiont of"
    return M.first_text(attributes, key)
