"""Joins that stay even when one key holds a large share of the rows, and that
keep large tables out of the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 8


def shuffled(table: DataFrame) -> DataFrame:
    """Marks a table that grows with the data: joins shuffle it.

    Spark plans a broadcast by the size of compressed files, and keeps to it
    when the rows turn out to take many times that in memory.  The driver would
    then collect all of them."""
    return table.hint("merge")


def lookup_join(rows: DataFrame, lookup: DataFrame, keys: list[str], spread_by: list[str],
                how: str = "left", salts: int = SALTS) -> DataFrame:
    """Adds the columns of ``lookup`` to ``rows``, joined on ``keys``.

    ``lookup`` holds one row per key.  Rows of one key are dealt over
    ``salts`` join keys by the columns ``spread_by``, and the lookup row is
    repeated for each of them; Spark can split the resulting partitions
    further when they are still uneven.  Rows with a null key match nothing:
    a left join keeps them, spread like all others, an inner or semi join
    drops them.
    """
    def salt(present: Column) -> Column:
        return F.when(present, F.pmod(F.xxhash64(*spread_by), F.lit(salts))).otherwise(
            -1 - F.pmod(F.xxhash64(*spread_by), F.lit(1 << 20)))

    present = F.lit(True)
    for key in keys:
        present = present & F.col(key).isNotNull()
        lookup = lookup.filter(F.col(key).isNotNull())
    salted = rows.withColumn("_salt", salt(present))
    # Spark takes exploded rows to be no more than before, and would collect all
    # copies of a large lookup to broadcast them.  It knows that a product grows.
    numbers = rows.sparkSession.range(salts).select(F.col("id").alias("_salt"))
    copies = lookup.crossJoin(F.broadcast(numbers))
    return salted.join(copies, [*keys, "_salt"], how).drop("_salt")
