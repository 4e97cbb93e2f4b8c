"""Host resolution: which host species a symbiont or metagenome belongs to.

* A symbiont names its host sample in its first 'sample symbiont of' value;
  it is keyed by that sample's taxId, one hop, whatever the host's
  checklist.
* A metagenome follows first 'sample derived from' values, starting at its
  own link, to the nearest sample with the specimen checklist; it is keyed
  by that ancestor's taxId.  The walk looks up at most 32 samples, so
  cycles end with an error instead of looping.

The metagenome walk uses pointer doubling: jump tables for 1, 2, 4, 8 and
16 steps are built by self-joins of the link table, and every walker then
takes one join per table.  That is a fixed number of joins whatever the
data (no loop until convergence), and long chains cost no more than short
ones.  The link table, each jump table and the result are checkpointed to the
shared work folder, so every table is computed once and the plans of jobs that
use them stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxaflow import schemas as S
from taxaflow.operators.skew import lookup_join, shuffled
from taxaflow.session import work_dir


def symbiont_hosts(samples: DataFrame) -> DataFrame:
    """One row per symbiont: ``accession, host_accession, host_tax_id,
    error_message``.  Needs ``accession, taxId, role, symbiont_of``."""
    symbionts = (samples.filter(F.col("role") == S.SYMBIONT)
                 .select("accession", F.col("symbiont_of").alias("host_accession")))
    hosts = samples.select(F.col("accession").alias("host_accession"),
                           F.col("taxId").alias("host_tax_id"),
                           F.lit(True).alias("host_found"))
    joined = lookup_join(symbionts, hosts, ["host_accession"], ["accession"])
    error = (F.when(F.col("host_accession").isNull(), F.lit(S.MISSING_SYMBIONT_LINK))
             .when(F.col("host_found").isNull(), F.lit(S.HOST_NOT_FOUND)))
    return joined.select("accession", "host_accession", "host_tax_id",
                         error.alias("error_message"))


def _jump_tables(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Tables ``(src, dst, n)`` for 2**k link steps from every stepping node.

    A stepping node is a sample without the specimen checklist that has a
    'sample derived from' link.  ``n`` is the number of steps taken; it is
    below 2**k only when the walk reached a node that does not step on.
    """
    step = (nodes.filter(F.col("kind") == "step")
            .select(F.col("accession").alias("src"), F.col("derived_from").alias("dst"),
                    F.lit(1).alias("n")))
    tables = [step.checkpoint(eager=True)]
    for _ in range(1, levels):
        prev = tables[-1]
        nxt = shuffled(prev).alias("b")
        doubled = (prev.alias("a").join(nxt, F.col("a.dst") == F.col("b.src"), "left")
                   .select(F.col("a.src").alias("src"),
                           F.coalesce(F.col("b.dst"), F.col("a.dst")).alias("dst"),
                           (F.col("a.n") + F.coalesce(F.col("b.n"), F.lit(0))).alias("n")))
        tables.append(doubled.checkpoint(eager=True))
    return tables


def metagenome_hosts(samples: DataFrame, max_lookups: int = S.MAX_HOST_LOOKUPS) -> DataFrame:
    """One row per metagenome: ``accession, host_accession, host_tax_id,
    lookups, error_message``.

    Needs ``accession, taxId, role, checklist, derived_from`` for every
    readable sample; hosts are searched among all of them.
    """
    work_dir(samples.sparkSession)
    nodes = samples.select(
        "accession", "taxId", "derived_from",
        F.when(F.col("checklist").isin(*S.SPECIMEN_CHECKLISTS), F.lit("host"))
        .when(F.col("derived_from").isNull(), F.lit("missing"))
        .otherwise(F.lit("step")).alias("kind")).checkpoint(eager=True)
    max_steps = max_lookups - 1
    levels = max(1, max_steps.bit_length())
    tables = _jump_tables(nodes, levels)

    walkers = (samples.filter(F.col("role") == S.METAGENOME)
               .select("accession", F.col("derived_from").alias("cur"),
                       F.lit(0).alias("t")))
    started = walkers.filter(F.col("cur").isNotNull())
    budget = max_steps
    for k in reversed(range(levels)):
        size = 1 << k
        if size > budget:
            continue
        budget -= size
        jump = shuffled(tables[k]).alias("j")
        started = (started.alias("w")
                   .join(jump, F.col("w.cur") == F.col("j.src"), "left")
                   .select(F.col("w.accession").alias("accession"),
                           F.coalesce(F.col("j.dst"), F.col("w.cur")).alias("cur"),
                           (F.col("w.t") + F.coalesce(F.col("j.n"), F.lit(0))).alias("t")))
    landed = started.join(
        shuffled(nodes).select(F.col("accession").alias("cur"), F.col("kind"),
                               F.col("taxId").alias("cur_tax_id")),
        "cur", "left")
    found = F.col("kind") == "host"
    error = (F.when(F.col("kind").isNull(), F.lit(S.HOST_NOT_FOUND))
             .when(F.col("kind") == "missing", F.lit(S.MISSING_DERIVED_LINK))
             .when(F.col("kind") == "step", F.lit(S.HOST_TOO_DEEP)))
    resolved = landed.select(
        "accession",
        F.when(found, F.col("cur")).alias("host_accession"),
        F.when(found, F.col("cur_tax_id")).alias("host_tax_id"),
        F.when(found, (F.col("t") + 1).cast("int")).alias("lookups"),
        error.alias("error_message"))
    unlinked = walkers.filter(F.col("cur").isNull()).select(
        "accession", F.lit(None).cast("string").alias("host_accession"),
        F.lit(None).cast("long").alias("host_tax_id"),
        F.lit(None).cast("int").alias("lookups"),
        F.lit(S.MISSING_DERIVED_LINK).alias("error_message"))
    return resolved.unionByName(unlinked).checkpoint(eager=True)


def member_keys(samples: DataFrame, max_lookups: int = S.MAX_HOST_LOOKUPS) -> DataFrame:
    """Every specimen, symbiont and metagenome with its host key.

    Columns: ``accession, role, key_tax_id, error_message``.  Specimens are
    keyed by their own taxId; a null key means the member cannot be placed
    (``error_message`` says why when a link failed).
    """
    specimens = samples.filter(F.col("role") == S.SPECIMEN).select(
        "accession", F.lit(S.SPECIMEN).alias("role"), F.col("taxId").alias("key_tax_id"),
        F.lit(None).cast("string").alias("error_message"))
    symbionts = symbiont_hosts(samples).select(
        "accession", F.lit(S.SYMBIONT).alias("role"), F.col("host_tax_id").alias("key_tax_id"),
        "error_message")
    metagenomes = metagenome_hosts(samples, max_lookups).select(
        "accession", F.lit(S.METAGENOME).alias("role"), F.col("host_tax_id").alias("key_tax_id"),
        "error_message")
    return specimens.unionByName(symbionts).unionByName(metagenomes)


def placed_members(samples: DataFrame, max_lookups: int = S.MAX_HOST_LOOKUPS) -> DataFrame:
    """Members whose key is a species, i.e. a taxId that some specimen has.

    Columns: ``accession, role, tax_id``.
    """
    keys = member_keys(samples, max_lookups).filter(F.col("key_tax_id").isNotNull())
    species = (samples.filter((F.col("role") == S.SPECIMEN) & F.col("taxId").isNotNull())
               .select(F.col("taxId").alias("key_tax_id")).distinct())
    # One species may have a large share of all members.
    return (lookup_join(keys, species, ["key_tax_id"], ["accession"], "left_semi")
            .select("accession", "role", F.col("key_tax_id").alias("tax_id")))
