"""Connected components of an undirected graph given as an edge table.

Every edge points from its larger to its smaller vertex.  Two steps
alternate: the first hangs the larger neighbours of a vertex on the smallest
neighbour it knows, the second does so with its smaller neighbours.  Both
keep components as they are, and they end in stars whose centre is the
smallest vertex of each component.  The number of rounds grows with the
logarithm of a component's length, so long chains are fine; the loop ends
only when a round changes nothing.  Each round is written to the shared work
folder, so plans do not grow and lost executors can be replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxaflow.operators.skew import lookup_join
from taxaflow.session import staged


def component_stars(edges: DataFrame) -> DataFrame:
    """``vertex, label`` for every vertex that is not the smallest of its
    component; label is the smallest.  ``edges(src, dst)`` are undirected
    and may repeat; edges with a null end or from a vertex to itself do not
    count."""
    current = staged(edges.filter(F.col("src") != F.col("dst"))
                     .select(F.greatest("src", "dst").alias("vertex"), F.least("src", "dst").alias("label"))
                     .distinct(), "edges")
    state = None
    while True:
        current = staged(_hang_smaller(staged(_hang_larger(current), "edges")), "edges")
        now = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("vertex", "label"))).first()
        if now == state:
            return current
        state = now


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Each vertex hands its smallest neighbour to its larger neighbours."""
    smallest = (edges.select("vertex", "label")
                .union(edges.select(F.col("label").alias("vertex"), F.col("label")))
                .groupBy("vertex").agg(F.min("label").alias("smallest")))
    return (lookup_join(edges.withColumnRenamed("label", "via"), smallest.withColumnRenamed("vertex", "via"),
                        ["via"], ["vertex"], "inner")
            .select("vertex", F.col("smallest").alias("label")).distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Each vertex and its smaller neighbours go to the smallest of them."""
    smallest = edges.groupBy("vertex").agg(F.min("label").alias("smallest"))
    moved = (lookup_join(edges, smallest, ["vertex"], ["label"], "inner")
             .filter(F.col("label") != F.col("smallest"))
             .select(F.col("label").alias("vertex"), F.col("smallest").alias("label")))
    return moved.union(smallest).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertex, label`` for every vertex of ``vertices(vertex)``: the label is
    the smallest vertex of its component."""
    stars = component_stars(edges)
    return (vertices.select("vertex").join(stars, "vertex", "left")
            .select("vertex", F.coalesce("label", "vertex").alias("label")))


def walk_to_roots(links: DataFrame, roots: DataFrame) -> DataFrame:
    """``vertex, root, distance`` for every vertex whose links lead to a root.

    ``links(vertex, parent)`` holds one row per vertex that steps on; roots
    (``roots(root)``) do not step on.  Each round doubles the length of all
    steps, so chains of any length take few rounds.  When a round adds nothing,
    what is left runs in circles: a longer chain would contain a shorter one
    that the round had to find.
    """
    found = staged(roots.select(F.col("root").alias("vertex"), "root", F.lit(0).alias("distance")), "roots")
    steps = staged(links.filter(F.col("parent").isNotNull()).select("vertex", "parent"), "steps")
    length, parts = 1, [found]
    while True:
        # Many vertices may share one parent.
        reached = staged(lookup_join(steps, found.withColumnRenamed("vertex", "parent"), ["parent"], ["vertex"], "inner")
                         .select("vertex", "root", (F.col("distance") + length).alias("distance")), "roots")
        if reached.isEmpty():
            return found
        parts.append(reached)
        found = parts[0]
        for part in parts[1:]:
            found = found.union(part)
        onward = steps.select(F.col("vertex").alias("parent"), F.col("parent").alias("next"))
        steps = staged(lookup_join(steps, onward, ["parent"], ["vertex"], "inner")
                       .select("vertex", F.col("next").alias("parent")), "steps")
        length *= 2
