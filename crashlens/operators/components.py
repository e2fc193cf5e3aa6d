"""Connected components of a bipartite graph by minimum-label propagation.

The graph links items (for example crashes) through shared keys (for example VINs). It is
kept as its edge list ``(key, item)``; no item-to-item pairs are ever built, so a key shared
by a huge number of items costs one edge per item, not one per pair.

Every item starts with its own id as label. Each round, every key takes the smallest label
of its items, every item the smallest label of its keys, and then every item also takes
its label's own label when smaller (pointer jumping), which halves the distance labels
still have to travel, so a long chain of items settles in about log2(length) rounds rather
than one round per link. Labels only decrease, and a round that changes none ends the loop;
each item then carries the smallest item id of its component. Every round's labels are
checkpointed to the shared checkpoint folder, so lineage stays short and a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bipartite_components(edges: DataFrame, key: str, item: str) -> DataFrame:
    """``item, component_id, component_size`` for every item with an edge.

    ``edges`` holds ``key`` and ``item`` columns (NULLs dropped, repeats ignored);
    ``component_id`` is the smallest item id in the component.
    """
    links = edges.select(key, item).where(F.col(key).isNotNull() & F.col(item).isNotNull()).distinct()
    links = links.checkpoint(eager=True)
    labels = links.select(item).distinct().withColumn("label", F.col(item)).checkpoint(eager=True)
    while True:
        key_labels = links.join(labels, item).groupBy(key).agg(F.min("label").alias("key_label"))
        offered = links.join(key_labels, key).groupBy(item).agg(F.min("key_label").alias("offered"))
        stepped = labels.join(offered, item, "left").select(
            item,
            F.col("label").alias("old_label"),
            F.least(F.col("label"), F.coalesce(F.col("offered"), F.col("label"))).alias("label"),
        )
        # Pointer jumping: an item's label is an item of the same component; take its label too.
        hop = stepped.select(F.col(item).alias("label"), F.col("label").alias("hop_label"))
        updated = stepped.join(hop, "label", "left").select(
            item,
            F.least(F.col("label"), F.coalesce(F.col("hop_label"), F.col("label"))).alias("new_label"),
            "old_label",
        )
        updated = updated.checkpoint(eager=True)
        settled = updated.where(F.col("new_label") < F.col("old_label")).isEmpty()
        labels = updated.select(item, F.col("new_label").alias("label"))
        if settled:
            sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
            return labels.join(sizes, "label").select(
                item, F.col("label").alias("component_id"), "component_size"
            )
