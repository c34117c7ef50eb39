"""Airport networks of flown routes: connected components and hop distances.

Both are iterative DataFrame jobs over the distinct edge list (repeated
flights collapse first, so the graph is at most airports x airports). Each
round is a join plus an aggregate; the driver only loops over rounds and
checks a count. Every few rounds the working table is checkpointed to the
shared folder so lineage stays short and a lost executor only redoes one
round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions import present_code
from flightlake.session import cut_lineage


def flown_edges(flown: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) edges between present codes."""
    return (flown.where(present_code("origin_icao") & present_code("dest_icao"))
            .select(F.col("origin_icao").alias("src"), F.col("dest_icao").alias("dst"))
            .distinct())


def connected_components(edges: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """(icao, component, size): component is the smallest code reachable ignoring direction.

    Min-label propagation: every node starts with its own code and repeatedly
    takes the smallest label among itself and its neighbours, until no label
    changes. Rounds are bounded by the graph's diameter.
    """
    both = (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .where(F.col("src") != F.col("dst")).distinct())
    both = cut_lineage(both)
    nodes = edges.select(F.col("src").alias("icao")).unionByName(
        edges.select(F.col("dst").alias("icao"))).distinct()
    labels = cut_lineage(nodes.select("icao", F.col("icao").alias("component")))
    for round_no in count(1):
        offers = (both.join(labels.withColumnRenamed("icao", "src"), "src")
                  .select(F.col("dst").alias("icao"), F.col("component").alias("offer")))
        best = offers.groupBy("icao").agg(F.min("offer").alias("offer"))
        updated = (labels.join(best, "icao", "left")
                   .select("icao", F.least("component", F.coalesce("offer", "component"))
                           .alias("component")))
        if round_no % checkpoint_every == 0:
            updated = cut_lineage(updated)
        else:
            updated = updated.cache()
        changed = (updated.join(labels.withColumnRenamed("component", "_old"), "icao")
                   .where(F.col("component") != F.col("_old")).limit(1).count())
        labels.unpersist()
        labels = updated
        if changed == 0:
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("icao", "component", "size")


def hops_from(edges: DataFrame, hub: str, checkpoint_every: int = 4) -> DataFrame:
    """(icao, hops): fewest directed edges from ``hub`` to each reachable code.

    Breadth-first search: each round expands the frontier by one edge and
    drops codes already reached, so every edge is joined at most once per
    round and the loop ends when the frontier is empty.
    """
    spark = edges.sparkSession
    edges = cut_lineage(edges.select("src", "dst").distinct())
    reached = spark.createDataFrame([(hub, 0)], "icao string, hops int")
    frontier = reached
    for depth in count(1):
        nxt = (frontier.join(edges, frontier["icao"] == edges["src"])
               .select(F.col("dst").alias("icao")).distinct()
               .join(reached.select("icao"), "icao", "left_anti")
               .select("icao", F.lit(depth).alias("hops")))
        nxt = cut_lineage(nxt) if depth % checkpoint_every == 0 else nxt.cache()
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt)
        if depth % checkpoint_every == 0:
            reached = cut_lineage(reached)
        frontier = nxt
    return reached


def airport_importance(flown: DataFrame, follow: float = 0.85, tolerance: float = 1e-9,
                       rounds_per_check: int = 8) -> DataFrame:
    """(icao, importance): the share of time a random traveller spends at each airport.

    With probability ``follow`` the traveller takes one of the flights that leave, each equally
    likely; otherwise, and where none leaves, any airport. Flights fold to one weight per pair
    of airports first. Each round moves all shares one step on; shares that no flight carries
    are spread evenly. The work ends when ``rounds_per_check`` rounds move less than ``tolerance`` in all.
    """
    usable = flown.where(present_code("origin_icao") & present_code("dest_icao"))
    routes = usable.groupBy(F.col("origin_icao").alias("src"), F.col("dest_icao").alias("dst")).count()
    leaving = routes.groupBy(F.col("src").alias("from")).agg(F.sum("count").alias("all"))
    steps = cut_lineage(routes.join(leaving, F.col("src") == F.col("from"))
                        .select("src", "dst", (F.col("count") / F.col("all")).alias("chance")))
    nodes = cut_lineage(steps.select(F.explode(F.array("src", "dst")).alias("icao")).distinct())
    airports = nodes.count()
    shares = nodes.withColumn("share", F.lit(1.0 / max(airports, 1)))
    while airports:
        before = shares
        for _ in range(rounds_per_check):
            carried = (steps.join(shares.withColumnRenamed("icao", "src"), "src")
                       .select(F.col("dst").alias("icao"), (F.col("share") * F.col("chance") * follow).alias("carried"))
                       # Airports that no flight reaches stay in.
                       .unionByName(nodes.withColumn("carried", F.lit(0.0)))
                       .groupBy("icao").agg(F.sum("carried").alias("carried")))
            # One row per airport stands in this window, whatever the number of flights.
            left = 1 - F.sum("carried").over(Window.partitionBy())
            shares = carried.select("icao", (F.col("carried") + left / airports).alias("share"))
        shares = cut_lineage(shares)
        moved = shares.join(before.withColumnRenamed("share", "before"), "icao").agg(
            F.sum(F.abs(F.col("share") - F.col("before")))).first()[0]
        if moved < tolerance:
            break
    return shares.withColumnRenamed("share", "importance")


# Reference statements for DuckDB: flown edges, components by recursive reachability, and
# breadth-first hops from the airport with the most flown departures (ties: smallest code).
_EDGES_SQL = """SELECT DISTINCT origin_icao AS src, dest_icao AS dst FROM flight_records
  WHERE status = 'REALIZADO' AND origin_icao NOT IN ('', 'NaN', 'None')
    AND dest_icao NOT IN ('', 'NaN', 'None')"""

AIRPORT_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (SELECT src, dst FROM ({_EDGES_SQL}) UNION SELECT dst, src FROM ({_EDGES_SQL})),
reach(icao, label) AS (
  SELECT src, src FROM e
  UNION
  SELECT e.dst, reach.label FROM reach JOIN e ON reach.icao = e.src),
lab AS (SELECT icao, min(label) AS component FROM reach GROUP BY icao)
SELECT icao, component, count(*) OVER (PARTITION BY component) AS size FROM lab
"""

HOPS_FROM_HUB_SQL = f"""
WITH RECURSIVE e AS ({_EDGES_SQL}),
hub AS (
  SELECT origin_icao AS icao FROM flight_records
  WHERE status = 'REALIZADO' AND origin_icao NOT IN ('', 'NaN', 'None')
  GROUP BY origin_icao ORDER BY count(*) DESC, origin_icao LIMIT 1),
n AS (SELECT count(*) AS nodes FROM (SELECT src FROM e UNION SELECT dst FROM e)),
bfs(icao, hops) AS (
  SELECT icao, 0 FROM hub
  UNION
  SELECT e.dst, bfs.hops + 1 FROM bfs JOIN e ON bfs.icao = e.src, n WHERE bfs.hops < n.nodes)
SELECT icao, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY icao
"""

AIRPORT_IMPORTANCE_SQL = """
WITH RECURSIVE f AS (
  SELECT origin_icao AS src, dest_icao AS dst, count(*) AS n FROM flight_records
  WHERE status = 'REALIZADO' AND origin_icao NOT IN ('', 'NaN', 'None') AND dest_icao NOT IN ('', 'NaN', 'None')
  GROUP BY ALL),
e AS (SELECT src, dst, n / sum(n) OVER (PARTITION BY src) AS p FROM f),
nodes AS (SELECT src AS icao FROM f UNION SELECT dst FROM f),
-- Without the travellers that start anew, shares stay in proportion and are scaled in the end.
waves(k, icao, v) AS (
  SELECT 0, icao, 1.0::DOUBLE FROM nodes
  UNION ALL
  SELECT k + 1, dst, sum(0.85 * v * p) FROM waves JOIN e ON icao = src WHERE k < 180 GROUP BY k, dst)
SELECT icao, sum(v) / (SELECT sum(v) FROM waves) AS importance FROM waves GROUP BY icao
"""
