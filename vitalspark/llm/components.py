"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node
    that has an edge.  ``edges`` has the columns ``a`` and ``b``.

    Each round hangs every node's neighbours on the smallest of them, first
    the larger neighbours, then the smaller ones, until the graph consists of
    stars.  Edges never become more.  Every round is stored, so a lost
    executor costs one round at most.
    """
    spark, folder = edges.sparkSession, new_work_dir(edges.sparkSession, "components")
    edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(
        ).write.parquet(f"{folder}/0")
    seen, turn = None, 0
    while True:
        now = spark.read.parquet(f"{folder}/{turn}")
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select("b", "b").distinct())
        seen, turn = mark, turn + 1
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
        ).alias("edge")).select("edge.*").where("a <> b").distinct()
        small.write.parquet(f"{folder}/{turn}")
