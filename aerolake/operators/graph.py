"""The airport route network: connected components and link-analysis rank.

Both run as iterations of DataFrame joins and aggregations over the edge list.
The iterated node table is written to the shared checkpoint folder after every
round, so the plan and lineage stay one round long and a lost executor costs one
round, not the whole computation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators.measures import active_flights
from aerolake.sources.workspace import shared_dir, stored


def route_network(lake: DataFrame):
    """Nodes (airport codes) and directed edges (src, dst) of all active flights over all days.

    Active flights are reduced to their two airport codes once and kept in the
    shared checkpoint folder; both the node and the edge list derive from it.
    """
    shared_dir(lake.sparkSession)
    ends = (active_flights(lake)
            .select(F.col("origin_airport_iata").alias("src"), F.col("destination_airport_iata").alias("dst"))
            .checkpoint())
    nodes = (ends.select(F.explode(F.array("src", "dst")).alias("node"))
             .where(F.col("node").isNotNull()).distinct())
    edges = ends.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return nodes, edges


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest node of its component (undirected).

    In each round all nodes of a label take the smallest label that any of them has next to it, then
    every label jumps to its own label (``label(label(v))``). So whole groups merge at once and long
    chains halve: the number of rounds grows with the log of the longest chain.

    Labels and links grow with the graph, so they are always shuffled: broadcasts of them would pass
    through the driver, several at a time.
    """
    links = (edges.select("src", "dst")
             .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
             .where(F.col("src") != F.col("dst")).distinct())
    links = stored(links, "links")
    labels = stored(nodes.select("node", F.col("node").alias("label")), "labels")
    for _ in range(max_rounds):
        offers = (links.join(labels.withColumnRenamed("node", "src").hint("merge"), "src")
                  .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("offer")))
        least = (labels.join(offers.hint("merge"), "node", "left")
                 .groupBy("label").agg(F.least(F.min("label"), F.min("offer")).alias("least")))
        merged = labels.join(least.hint("merge"), "label", "left").select("node", "label", "least")
        parent = merged.select(F.col("node").alias("least"), F.col("least").alias("next"))
        jumped = stored(merged.join(parent.hint("merge"), "least", "left")
                        .select("node", F.col("next").alias("label"), (F.col("next") != F.col("label")).alias("moved")), "labels")
        labels = jumped.select("node", "label")
        if not jumped.where("moved").limit(1).count():
            return labels
    raise RuntimeError(f"components still changed after {max_rounds} rounds")


def route_network_components(lake: DataFrame) -> DataFrame:
    """Per airport code: its component (smallest code in it) and the component's size."""
    labels = connected_components(*route_network(lake))
    sizes = labels.groupBy(F.col("label").alias("_c")).agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, F.col("label") == F.col("_c"))
            .select(F.col("node").alias("airport_iata"), F.col("label").alias("component"), "size"))


def weighted_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
                  tolerance: float = 1e-12, max_rounds: int = 500) -> DataFrame:
    """Stationary link-analysis rank of a weighted directed graph.

    ``edges`` holds (src, dst, weight) with src != dst.  A node without
    outgoing weight spreads its score evenly over all nodes.  Iterates until
    the scores move by less than ``tolerance`` in total.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    links = (edges.join(out_w, "src")
             .select("src", "dst", (F.col("weight") / F.col("_w")).alias("p")).checkpoint())
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    scores = (nodes.join(has_out, "node", "left")
              .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"),
                      F.lit(1.0 / n).alias("score")).checkpoint())
    dangling = scores.where(~F.col("has_out")).agg(F.sum("score")).collect()[0][0] or 0.0
    for _ in range(max_rounds):
        flow = (links.join(scores.select(F.col("node").alias("src"), "score"), "src")
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("score") * F.col("p")).alias("flow")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (scores.join(flow, "node", "left")
               .select("node", "has_out", "score",
                       (F.lit(base) + damping * F.coalesce("flow", F.lit(0.0))).alias("next"))
               .checkpoint())
        delta, dangling = new.agg(
            F.sum(F.abs(F.col("next") - F.col("score"))),
            F.sum(F.when(~F.col("has_out"), F.col("next")).otherwise(0.0))).collect()[0]
        dangling = dangling or 0.0
        scores = new.select("node", "has_out", F.col("next").alias("score"))
        if delta < tolerance:
            return scores.select("node", "score")
    raise RuntimeError(f"scores still moved by {delta} after {max_rounds} rounds")


def airport_hub_rank(lake: DataFrame, damping: float = 0.85) -> DataFrame:
    """Hub score of every airport over the route network weighted by active flights."""
    nodes, flights = route_network(lake)
    edges = (flights.where(F.col("src") != F.col("dst"))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    ranked = weighted_rank(nodes, edges, damping)
    return ranked.select(F.col("node").alias("airport_iata"), "score")
