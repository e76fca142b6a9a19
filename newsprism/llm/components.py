"""Connected components of a link table too large for one machine."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable over the links (a, b), for linked nodes.

    Each round takes the smallest label among a node's neighbours, then the label of that label,
    and is written to the shared folder; the number of rounds grows with the logarithm of the
    longest chain in practice. Minima combine before the shuffle, so popular nodes stay cheap.
    """
    spark, folder = links.sparkSession, f"{shared_dir(links.sparkSession)}/components-{uuid.uuid4().hex}"
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct()
    both.write.parquet(f"{folder}/links")
    both = spark.read.schema("a long, b long").parquet(f"{folder}/links")
    labels, turn = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")), 0
    while True:
        labels.write.parquet(f"{folder}/{turn}")
        labels = spark.read.schema("node long, component long").parquet(f"{folder}/{turn}")
        near = both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("at")).agg(F.min("component").alias("least"))
        lower = labels.join(near, F.col("node") == F.col("at")).select("node", "component", F.least("component", "least").alias("next"))
        if lower.where("next < component").isEmpty():
            return labels
        up = labels.select(F.col("node").alias("_at"), F.col("component").alias("_up"))
        labels = lower.join(up, F.col("next") == F.col("_at"), "left").select("node", F.least("next", "_up").alias("component"))
        turn += 1
