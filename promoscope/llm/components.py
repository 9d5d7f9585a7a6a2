"""Connected components of a link table, without leaving the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` holds pairs (a, b) of longs.  Returns (node, component).  Each
    round passes the smallest known label to all neighbours and then follows
    labels to their own labels, so long chains shrink quickly.  Every round is
    written to the shared folder, which cuts the lineage and survives the loss
    of executors.  No links give an empty result.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    links.select("a", "b").union(links.select("b", "a")).distinct().write.parquet(f"{folder}/edges")
    edges = spark.read.schema("a long, b long").parquet(f"{folder}/edges")
    (edges.groupBy(F.col("a").alias("node"))
     .agg(F.least(F.min("b"), F.col("node")).alias("component"), F.lit(True).alias("changed"))
     .write.parquet(f"{folder}/0"))
    step = 0
    while True:
        schema = "node long, component long, changed boolean"
        labels = spark.read.schema(schema).parquet(f"{folder}/{step}")
        if labels.filter("changed").isEmpty():
            return labels.select("node", "component")
        heard = (edges.join(labels.select(F.col("node").alias("b"), "component"), "b")
                 .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("heard")))
        near = (labels.select("node", F.col("component").alias("was")).join(heard, "node")
                .select("node", "was", F.least("was", "heard").alias("component")))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        step += 1
        (near.join(jump, "component", "left")
         .select("node", F.least("component", F.coalesce("further", "component")).alias("component"), "was")
         .select("node", "component", (F.col("component") < F.col("was")).alias("changed"))
         .write.parquet(f"{folder}/{step}"))
