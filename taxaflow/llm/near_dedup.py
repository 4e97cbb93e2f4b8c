"""Near-duplicate documents by SimHash with covering hash tables.

A text's fingerprint has a bit for each bit of a 64-bit hash: it is set when
most of the text's word shingles set it.  Texts that share most shingles
have fingerprints that differ in few bits.

To find all fingerprints within ``radius`` bits of each other without
comparing every pair, each bit position gets a non-zero label of
``radius + 1`` bits, and each non-zero vector of that length makes one hash
table: its mask keeps the positions whose label has an odd number of bits in
common with the vector.  However ``radius`` positions are chosen, some vector
is orthogonal to all their labels, so its mask ignores them: a pair within
the radius falls into one bucket of at least one table, always.

Large buckets are cut into blocks, and every pair of blocks is compared by
itself, so no task holds more than two blocks of a bucket.  Comparing emits
only links that join two groups, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaflow.operators.graph import component_stars
from taxaflow.operators.skew import lookup_join
from taxaflow.session import staged

SHINGLE = 4
RADIUS = 4
SEED = 42
BLOCK = 8192


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit fingerprint of a text; 0 for a text without words.

    A-Z is lower-cased, words are separated by ASCII white space, and
    shingles count as often as they occur.  A text of fewer words than a
    shingle has one shingle, the whole text."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1).tolist()
    starts = [0, *(end + 1 for end in ends[:-1])]
    value = xxhash.xxh64_intdigest
    hashes = np.array([value(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:])]
                      or [value(joined, SEED)], np.uint64)
    votes = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, bits`` (the fingerprint as a signed long) for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pa.array([simhash(text.as_py(), shingle) for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], bits], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bits long")


def covering_masks(radius: int = RADIUS) -> list[int]:
    """One mask (signed) per hash table; see the module's description."""
    vectors = range(1, 2 ** (radius + 1))
    labels = [vectors[i % len(vectors)] for i in range(64)]
    masks = [sum(1 << i for i, label in enumerate(labels) if (label & v).bit_count() % 2) for v in vectors]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while True:
        above = parent[nodes]
        if (above == nodes).all():
            return nodes
        nodes = parent[above]


def _bucket_links(bucket: np.ndarray, bits: np.ndarray, ids: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links within ``radius`` between rows of one bucket; ``bucket`` numbers
    the buckets and ascends.  Rows are compared with those ``gap`` places
    later, for growing gaps, while any two of them share a bucket.  Links
    between rows that are already connected are left out."""
    parent = np.arange(len(ids))
    left, gap = parent[:-1], 1
    while len(left := left[left + gap < len(ids)]):
        left = left[bucket[left] == bucket[left + gap]]
        near = left[np.bitwise_count(bits[left] ^ bits[left + gap]) <= radius]
        near = near[_roots(parent, near) != _roots(parent, near + gap)]
        for a, b in zip(near.tolist(), (near + gap).tolist()):
            ra, rb = (int(_roots(parent, np.array([x]))[0]) for x in (a, b))
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
                yield int(ids[a]), int(ids[b])
        gap += 1


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links from rows sorted by bucket; a bucket that may go on in the next
    batch waits for it."""
    def found(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
        pairs = list(_bucket_links(np.cumsum(rows["first"]), rows["bits"].view(np.uint64), rows["id"], radius))
        src, dst = zip(*pairs) if pairs else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    kept: dict[str, np.ndarray] = {}
    for batch in batches:
        rows = {name: batch[name].to_numpy() for name in batch.schema.names}
        rows = {name: np.concatenate((kept[name], rows[name])) for name in rows} if kept else rows
        changed = [rows[name][1:] != rows[name][:-1] for name in ("mask", "key", "block_a", "block_b")]
        first = np.append(True, np.logical_or.reduce(changed))
        last = int(np.flatnonzero(first)[-1]) if len(first) else 0
        kept = {name: column[last:] for name, column in rows.items()}
        yield found({"first": first[:last], "bits": rows["bits"][:last], "id": rows["id"][:last]})
    if kept:
        yield found({"first": np.zeros(len(kept["id"]), bool), "bits": kept["bits"], "id": kept["id"]})


def near_links(prints: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """``src, dst`` pairs of ids of ``prints(id, bits)``, distinct in bits,
    that connect all rows whose bits differ in ``radius`` places or fewer."""
    masks = F.array(*map(F.lit, covering_masks(radius)))
    rows = (prints.select("id", "bits", F.explode(masks).alias("mask"))
            .withColumn("key", F.col("bits").bitwiseAND(F.col("mask"))))
    # Buckets of more than a block: each row meets the rows of every block.
    large = (rows.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > block)
             .select("mask", "key", F.ceil(F.col("n") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = (lookup_join(rows, large, ["mask", "key"], ["id"]).fillna(1, ["blocks"])
            .select("id", "bits", "mask", "key", own.alias("own"), other.alias("other"))
            .select("id", "bits", "mask", "key", F.least("own", "other").alias("block_a"),
                    F.greatest("own", "other").alias("block_b")))
    group = ["mask", "key", "block_a", "block_b"]
    return (rows.repartition(*group).sortWithinPartitions(*group)
            .mapInArrow(lambda batches: _links(batches, radius), "src long, dst long"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of
    ``docs(doc_id, text)``.

    component_id is the smallest doc_id that can be reached over texts whose
    fingerprints differ in at most ``radius`` bits, itself included.  Texts
    without words, null ones too, share fingerprint 0.  Rows that repeat a
    doc_id count as texts of that document; rows without a doc_id take the
    component of documents with the same fingerprint, or null."""
    marked = staged(fingerprints(docs, shingle), "fingerprints")
    first = marked.groupBy("bits").agg(F.min("doc_id").alias("id"))
    prints = staged(first.filter(F.col("id").isNotNull()), "distinct-fingerprints")
    # A document with two texts connects their fingerprints.
    same = marked.join(prints, "bits").filter(F.col("doc_id") != F.col("id")).select(
        F.col("doc_id").alias("src"), F.col("id").alias("dst"))
    stars = component_stars(near_links(prints, radius).union(same))
    components = prints.join(stars, F.col("id") == F.col("vertex"), "left").select(
        "bits", F.coalesce("label", "id").alias("component_id"))
    return lookup_join(marked, components, ["bits"], ["doc_id"]).select(
        "doc_id", _hex("bits").alias("fingerprint"), "component_id")


def _hex(bits: str) -> Column:
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def keep_one_each(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the
    smallest doc_id.

    Groups go by the texts alone.  Rows without a doc_id count like others,
    and come last in their group; rows that repeat a doc_id stay when their
    texts are unlike."""
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")), shingle, radius)
    order = F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id"), F.col("row").alias("row"))
    kept = (found.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", order.alias("order")), "row")
            .groupBy("component_id").agg(F.min("order")["row"].alias("row")))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every ``documents`` row."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
