"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, min_by, when, xxhash64

from spokehouse.operators.joins import skew_safe_join
from spokehouse.sources.scratch import materialize

_MIN_NEIGHBOUR_ITERATIONS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node with an undirected edge (`a`, `b`) to another.

    Nodes are integers, and each component is identified by one of its nodes. Each iteration merges
    every node into the node with the smallest hash among itself and its neighbours. This shrinks
    the graph by a constant factor regardless of topology or numbering, so a chain of n nodes takes
    O(log n) iterations, each on a smaller graph.

    The first iterations use the smallest node ID instead. Most input groups are stars centred on
    their smallest member, which then collapse at once, whereas hashing would only about halve them.
    """
    edges = materialize(_normalize_edges(edges))
    contractions = []
    while not edges.isEmpty():
        use_min_id = len(contractions) < _MIN_NEIGHBOUR_ITERATIONS
        leaders = (
            _find_min_neighbours(edges)
            if use_min_id
            else _pick_random_leaders(edges, seed=len(contractions))
        )
        contractions.append(leaders)
        edges = materialize(_contract_edges(edges, leaders))

    components = edges.selectExpr("a AS node", "b AS component")
    for leaders in reversed(contractions):
        leader_components = components.withColumnRenamed("node", "leader")
        components = skew_safe_join(
            leaders, leader_components, ["leader"], "left"
        ).selectExpr("node", "coalesce(component, leader) AS component")
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr("explode(array(a, b)) AS node", "a")
    return endpoints.groupBy("node").agg(F.min("a").alias("leader"))


def _pick_random_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        """Hash a node ID. Distinct integers never collide, so task retries are deterministic."""
        return xxhash64(column, lit(seed))

    min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("leader")
    )
    return endpoints.groupBy("node").agg(
        min_by("leader", hash_node("leader")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = skew_safe_join(
            edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
        )
    return _normalize_edges(edges.selectExpr("leader_a AS a", "leader_b AS b"))
