"""Connected components by minimum-label propagation with shortcutting.

Each vertex starts with its own id as label.  A round gives every vertex
the smallest label among itself and its neighbours, then replaces each
label by its label's label (pointer jumping), which halves chains of
labels; rounds repeat until no label changes.  Edges are never expanded
into all pairs of a group: callers link each member of a group to one hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsweep.session import shuffled, stored


def min_label_components(edges: DataFrame) -> DataFrame:
    """``(v, label)`` for every vertex of ``edges (a, b)``: label = min vertex of its component.

    Labels only ever decrease, so the rounds end; there is no round limit
    that could stop before every component has its minimum.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct(), "components")
    labels = both.groupBy(F.col("a").alias("v")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    labels = stored(labels, "components")
    while True:
        offered = both.join(shuffled(labels.select(F.col("v").alias("b"), F.col("label").alias("nl"))), "b").groupBy(
            F.col("a").alias("v")
        ).agg(F.min("nl").alias("nl"))
        step = labels.join(shuffled(offered), "v", "left").select("v", F.least("label", F.coalesce("nl", "label")).alias("label"))
        hop = step.alias("s").join(
            shuffled(step.select(F.col("v").alias("lv"), F.col("label").alias("ll"))), F.col("s.label") == F.col("lv"), "left"
        ).select("v", F.least("label", F.coalesce("ll", "label")).alias("label"))
        new = stored(hop, "components")
        changed = new.join(shuffled(labels.select("v", F.col("label").alias("old"))), "v").where(F.col("label") != F.col("old"))
        n = changed.limit(1).count()
        labels = new
        if n == 0:
            break
    return labels
