"""Placing documents in shards by descending a weighted tree of regions, racks and shards.

At every level the document's key draws one exponential variate per child, scaled by the
child's weight, and follows the smallest. A child wins in proportion to its weight, and a
change of weights only moves documents into or out of the subtrees whose weights changed:
draws among the other children stay as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each shard's documents are numbered in so many independent parts, so that no task sorts a shard.
SLOT_PARTS = 1024


def shard_tree(shards: int, founding: int = 40, racks_per_region: int = 2,
               shards_per_rack: int = 4) -> list[list[list[tuple[int, float]]]]:
    """Regions, each a list of racks, each a list of (shard, weight), for shards 0 to ``shards`` - 1.

    The first ``founding`` shards fill racks and regions in order. Every later shard opens a
    region of its own, so adding one changes no other subtree's weight: documents move only
    into the new shard.
    """
    if shards < 1:
        raise ValueError("a tree needs at least one shard")
    first = [(s, 1.0) for s in range(min(shards, founding))]
    racks = [first[i:i + shards_per_rack] for i in range(0, len(first), shards_per_rack)]
    regions = [racks[i:i + racks_per_region] for i in range(0, len(racks), racks_per_region)]
    return regions + [[[(s, 1.0)]] for s in range(founding, shards)]


def _child(name: int, weight: float, children: Column | None = None) -> Column:
    fields = [F.lit(name).alias("name"), F.lit(float(weight)).alias("weight")]
    return F.struct(*fields, *([children.alias("children")] if children is not None else []))


def _tree_column(tree) -> Column:
    """The tree as a constant array; an inner node weighs as much as all shards under it."""
    regions = []
    for r, racks in enumerate(tree):
        nodes = [_child(k, sum(w for _, w in rack), F.array(*[_child(s, w) for s, w in rack]))
                 for k, rack in enumerate(racks)]
        regions.append(_child(r, sum(w for rack in racks for _, w in rack), F.array(*nodes)))
    return F.array(*regions)


def _drawn(children: Column, key: Column, *above: Column) -> Column:
    """The child that wins the weighted draw of ``key``; ``above`` names the nodes passed so far."""
    def draw(child: Column, position: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, *above, child["name"]), 11)
        uniform = (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.ln(uniform) / child["weight"]).alias("draw"), position.alias("at"))

    return F.element_at(children, F.array_min(F.transform(children, draw))["at"] + 1)


def place(docs: DataFrame, tree, key: str = "doc_id", into: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row in column ``into`` (replaced if it exists).

    Only ``key`` and the tree decide, so repeated rows share a shard, reruns agree, and rows
    with a null key all go to one shard. An empty table stays empty. Weights must be positive.
    """
    if any(w <= 0 for racks in tree for rack in racks for _, w in rack):
        raise ValueError("every shard needs a positive weight")
    k = F.col(key)
    region = _drawn(_tree_column(tree), k, F.lit("region"))
    named = docs.withColumn("__region", region)
    named = named.withColumn("__rack", _drawn(F.col("__region.children"), k, F.lit("rack"),
                                              F.col("__region.name")))
    shard = _drawn(F.col("__rack.children"), k, F.lit("shard"), F.col("__region.name"),
                   F.col("__rack.name"))
    return named.withColumn(into, shard["name"]).drop("__region", "__rack")


def number_slots(placed: DataFrame, key: str = "doc_id", shard: str = "shard") -> DataFrame:
    """Add ``slot``: a gapless number from 0 for each row within its shard.

    Rows are numbered inside parts of a shard (a hash of the key) and shifted by the sizes of
    the parts before, so the largest sort is a thousandth of a shard. Repeated keys get slots
    of their own; which of them comes first is open.
    """
    parted = placed.withColumn("__part", F.pmod(F.xxhash64(F.lit("slot"), F.col(key)),
                                                F.lit(SLOT_PARTS)))
    before = Window.partitionBy("__shard").orderBy("__in").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (parted.groupBy(F.col(shard).alias("__shard"), F.col("__part").alias("__in"))
              .agg(F.count(F.lit(1)).alias("__n"))
              .select("__shard", "__in",
                      F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    within = F.row_number().over(Window.partitionBy(shard, "__part").orderBy(key))
    return (parted.withColumn("__row", within)
            .join(starts, (F.col(shard) == F.col("__shard")) & (F.col("__part") == F.col("__in")))
            .withColumn("slot", F.col("__start") + F.col("__row") - 1)
            .drop("__part", "__shard", "__in", "__start", "__row"))
