"""Joins with lookups and tables of different sizes."""

from pyspark.sql import functions as F
from taxaflow.operators.records import with_record_counts
from taxaflow.operators.skew import lookup_join
from taxaflow.operators.taxonomy import species_lineages
from taxaflow.session import staged


def test_copies_of_a_lookup_count_for_its_size(spark, capsys):
    lookup = staged(spark.range(20_000).select(F.col("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v")),
                    "lookup")
    rows = staged(spark.range(50_000).select((F.col("id") % 3).alias("k"), F.col("id").alias("row")), "rows")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Above the size of the lookup's file, below that of its copies.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(3 << 20))
    try:
        joined = lookup_join(rows, lookup, ["k"], ["row"])
        joined.explain()
        assert "SortMergeJoin" in capsys.readouterr().out
        assert joined.count() == 50_000
        assert joined.select("v").distinct().count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _archive(spark, fields: tuple[str, ...], accession: str):
    """Two records of sample 's1', one of them twice."""
    rows = spark.createDataFrame([("s1", "r1"), ("s1", "r1"), ("s1", "r2")], ["sample_accession", accession])
    return staged(rows.select("*", *[F.lit("").alias(f) for f in fields if f not in rows.columns]), "records")
