"""A plain-Python model of the jobs' semantics, used as a brute-force check.

It reads the same Parquet tables row by row and computes results with
ordinary loops, dictionaries, ``str.split`` and ElementTree, independently
of the Spark code paths.
"""

from __future__ import annotations

import json
import os
import xml.etree.ElementTree as ET
from collections import defaultdict

import pyarrow.parquet as pq

SPECIMEN = "ERC000053"
METAGENOME = ("ERC000013", "ERC000047")
KEYS = ("gene_id", "gene_version", "gene_source", "gene_biotype", "transcript_id",
        "transcript_version", "transcript_source", "transcript_biotype", "tag", "exon_number",
        "exon_id", "exon_version", "protein_id", "protein_version", "gene_name")
RANKS = ("kingdom", "phylum", "class", "order", "family", "genus", "species", "cohort", "forma",
         "infraclass", "infraorder", "parvorder", "section", "series", "species_group",
         "species_subgroup", "subclass", "subcohort", "subfamily", "subgenus", "subkingdom",
         "suborder", "subphylum", "subsection", "subspecies", "subtribe", "superclass",
         "superfamily", "superkingdom", "superorder", "superphylum", "tribe", "varietas")


def rows(root: str, name: str) -> list[dict]:
    out = pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()
    for r in out:
        if "characteristics" in r and isinstance(r["characteristics"], list):
            r["characteristics"] = dict(r["characteristics"])
    return out


def first_text(ch: dict, key: str):
    vals = ch.get(key)
    if not vals:
        return None
    return vals[0].get("text")


def fold(ch: dict, key: str):
    vals = ch.get(key)
    if vals is None:
        return None
    return ", ".join(v["text"] for v in vals if v.get("text") is not None)


def role(ch: dict) -> str:
    c = first_text(ch, "ENA-CHECKLIST")
    if c == SPECIMEN:
        return "symbiont" if first_text(ch, "symbiont") == "Y" else "specimen"
    if c in METAGENOME:
        return "metagenome"
    return "error"


def current(root: str, readable_only: bool = True) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for r in rows(root, "biosamples"):
        b = best.get(r["accession"])
        if b is None or r["seq"] > b["seq"]:
            best[r["accession"]] = r
    if readable_only:
        best = {a: r for a, r in best.items() if r["status"] == 200}
    return best


def walk(samples: dict[str, dict], acc: str, max_lookups: int = 32):
    """(host_accession, host_tax_id, lookups, error) of a metagenome."""
    p = first_text(samples[acc]["characteristics"], "sample derived from")
    if p is None:
        return None, None, None, "missing 'sample derived from' field for metagenome sample"
    for n in range(1, max_lookups + 1):
        s = samples.get(p)
        if s is None:
            return None, None, None, "host sample not found"
        if first_text(s["characteristics"], "ENA-CHECKLIST") == SPECIMEN:
            return p, s["taxId"], n, None
        nxt = first_text(s["characteristics"], "sample derived from")
        if nxt is None:
            return None, None, None, "missing 'sample derived from' field for metagenome sample"
        p = nxt
    return None, None, None, "host chain exceeds max depth"


def symbiont_host(samples, acc):
    h = first_text(samples[acc]["characteristics"], "sample symbiont of")
    if h is None:
        return None, None, "missing 'sample symbiont of' field for symbiont sample"
    if h not in samples:
        return h, None, "host sample not found"
    return h, samples[h]["taxId"], None


def member_keys(samples):
    """accession -> (role, key taxId or None)."""
    out = {}
    for a, s in samples.items():
        r = role(s["characteristics"])
        if r == "specimen":
            out[a] = (r, s["taxId"])
        elif r == "symbiont":
            out[a] = (r, symbiont_host(samples, a)[1])
        elif r == "metagenome":
            out[a] = (r, walk(samples, a)[1])
    return out


def species_ids(samples):
    return {s["taxId"] for s in samples.values()
            if role(s["characteristics"]) == "specimen" and s["taxId"] is not None}


# ------------------------------------------------------------------ XML ----

def parse(xml: str):
    try:
        return ET.fromstring(xml)
    except ET.ParseError:
        return None


def path_text(xml: str, path: str):
    node = parse(xml)
    for name in path.split("/"):
        if node is None:
            return None
        node = node.find(name)
    if node is None:
        return None
    return node.text or ""


def lineage(xml: str):
    """List of ancestor attribute dicts, or None when there is no lineage."""
    root = parse(xml)
    if root is None:
        return None
    taxon = root.find("taxon")
    if taxon is None:
        return None
    lin = taxon.find("lineage")
    if lin is None:
        return None
    return [dict(t.attrib) for t in lin.findall("taxon")]


def rank_entry(lin, rank):
    hit = None
    for a in lin:
        if a.get("rank") == rank:
            hit = a
    if hit is None:
        return "Other", "Other", None
    return (hit.get("scientificName") or "Other", hit.get("commonName") or "Other",
            hit.get("taxId") or None)


# ------------------------------------------------------------------ GTF ----

def widen(info: str) -> dict:
    out = {k: None for k in KEYS}
    for item in info.split(";"):
        toks = item.split()
        if len(toks) == 2 and toks[0] in KEYS:
            out[toks[0]] = toks[1].replace('"', "")
    return out


def pairs(info: str) -> dict:
    out = {}
    for item in info.split(";"):
        toks = item.split()
        if len(toks) == 2:
            out[toks[0]] = toks[1].replace('"', "")
    return out


# ----------------------------------------------------------------- JSON ----

def readable_doc(doc: str):
    try:
        d = json.loads(doc)
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


def annotated(doc) -> bool:
    return bool(doc) and isinstance(doc.get("annotation"), list) and len(doc["annotation"]) > 0


def first_hit(root: str, rank_one_only: bool = False):
    best = {}
    for r in rows(root, "common_names"):
        if rank_one_only and r["hit_rank"] != 1:
            continue
        b = best.get(r["scientific_name"])
        if b is None or r["hit_rank"] < b["hit_rank"]:
            best[r["scientific_name"]] = r
    return {k: v["commonName"] for k, v in best.items()}


def common_name(hits, organism):
    if organism is None or organism == "":
        return None
    return hits.get(organism) or "Not specified"


def sample_sets(root: str):
    runs = defaultdict(set)
    for r in rows(root, "read_runs"):
        runs[r["sample_accession"]].add(r["run_accession"])
    asm = defaultdict(set)
    for r in rows(root, "genome_assemblies"):
        asm[r["sample_accession"]].add(r["accession"])
    return runs, asm
