"""Graph operators over edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import run_dir
from tidewater.sources import lake


def _jump(label: DataFrame) -> DataFrame:
    """Each node takes the label of the node its label names, when smaller."""
    named = label.select(F.col("node").alias("comp"), F.col("comp").alias("jump"))
    return label.join(named, "comp", "left").select("node", F.least("comp", F.coalesce("jump", "comp")).alias("comp"))


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has one column ``node`` (long ids); ``edges`` has ``src`` and ``dst``
    and is read as undirected. The graph never leaves the executors.

    Labels always name a node of the same component and only decrease. Each round:

    - a node takes the smallest label among itself and its neighbours;
    - the node its old label names takes the smallest label its members saw
      (hooking, so whole label trees merge at their roots);
    - every node then follows its label twice (pointer jumping).

    At the fixed point neighbours agree and the smallest node names itself, so every
    label is its component's minimum. Hooking plus jumping shortens label chains
    every round, so long paths take far fewer rounds than their length (a shuffled
    20,000-node path: ten rounds).

    All work is joins and aggregates. Each round is written as a table under the
    shared folder and read back: that cuts the lineage, survives lost executors, and
    gives the planner fresh sizes (a checkpointed relation would carry the previous
    round's size estimate, which compounds across rounds). Returns ``(node, component)``.
    """
    spark = nodes.sparkSession
    pairs = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).where(F.col("a") != F.col("b"))
    work = run_dir(spark, "components")
    both_path = f"{work}/edges"
    pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().write.parquet(both_path)
    both = spark.read.parquet(both_path)
    path = f"{work}/round-0"
    nodes.select(F.col(node).alias("node"), F.col(node).alias("comp")).distinct().write.parquet(path)
    label = spark.read.parquet(path)
    rounds = 0
    while True:
        rounds += 1
        around = (
            both.join(label.select(F.col("node").alias("b"), F.col("comp").alias("near")), "b")
            .groupBy("a")
            .agg(F.min("near").alias("near"))
        )
        seen = label.join(around.withColumnRenamed("a", "node"), "node", "left")
        own = seen.select("node", F.least("comp", F.coalesce("near", "comp")).alias("comp"))
        hooks = seen.where(F.col("near") < F.col("comp")).groupBy(F.col("comp").alias("node")).agg(
            F.min("near").alias("hook")
        )
        step = own.join(hooks, "node", "left").select("node", F.least("comp", F.coalesce("hook", "comp")).alias("comp"))
        step = _jump(_jump(step))
        next_path = f"{work}/round-{rounds}"
        step.write.parquet(next_path)
        step = spark.read.parquet(next_path)
        moved = step.alias("n").join(label.alias("o"), "node").where(F.col("n.comp") != F.col("o.comp")).limit(1).count()
        lake.remove(spark, path)
        label, path = step, next_path
        if moved == 0:
            return label.withColumnRenamed("node", node).withColumnRenamed("comp", "component")
