"""Walking manager links to the top of a hierarchy, by pointer doubling.

Each round joins every unresolved walk with the walk state of the staff it
currently points at, doubling the distance covered, so a hierarchy of depth
d needs about log2(d) rounds of distributed joins. State is checkpointed to
the cluster's checkpoint folder each round so lineage stays short. Walks
still unresolved after enough rounds to cover every staff member must
revisit someone: they are cycles.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.session import shared_root

ACTIVE, TOP, BROKEN = "active", "top", "broken"


def management_chain(staffs: DataFrame, id_col: str = "staff_id", parent_col: str = "manager_id") -> DataFrame:
    """Per staff: levels to the top, the top's id, and whether the chain breaks.

    A walk stops at a null manager (top) or at a manager naming no staff
    (broken); a walk meeting a staff twice is a cycle (levels and top null,
    broken true). Staff ids are unique.
    """
    shared_root(staffs.sparkSession)
    nodes = staffs.select(F.col(id_col).alias("node"), F.col(parent_col).alias("parent"))
    known = nodes.select(F.col("node").alias("parent")).withColumn("parent_known", F.lit(True))
    state = (nodes.join(known, "parent", "left").select(
        "node",
        F.when(F.col("parent").isNull(), F.col("node"))
         .when(F.col("parent_known").isNull(), F.col("node"))
         .otherwise(F.col("parent")).alias("target"),
        F.when(F.col("parent").isNull() | F.col("parent_known").isNull(), F.lit(0)).otherwise(F.lit(1))
         .cast("long").alias("steps"),
        F.when(F.col("parent").isNull(), F.lit(TOP))
         .when(F.col("parent_known").isNull(), F.lit(BROKEN)).otherwise(F.lit(ACTIVE)).alias("status"),
    ))
    state = state.checkpoint()
    total = state.count()
    rounds = max(1, math.ceil(math.log2(max(total, 2)))) + 1
    for _ in range(rounds):
        if state.where(F.col("status") == ACTIVE).limit(1).count() == 0:
            break
        hop = state.select(F.col("node").alias("target"), F.col("target").alias("next_target"),
                           F.col("steps").alias("next_steps"), F.col("status").alias("next_status"))
        moved = state.join(hop, "target", "left")
        active = F.col("status") == ACTIVE
        state = moved.select(
            "node",
            F.when(active, F.col("next_target")).otherwise(F.col("target")).alias("target"),
            F.when(active, F.col("steps") + F.col("next_steps")).otherwise(F.col("steps")).alias("steps"),
            F.when(active, F.col("next_status")).otherwise(F.col("status")).alias("status"),
        ).checkpoint()
    cycle = F.col("status") == ACTIVE
    return state.select(
        F.col("node").alias(id_col),
        F.when(cycle, F.lit(None)).otherwise(F.col("steps")).cast("int").alias("levels"),
        F.when(cycle, F.lit(None)).otherwise(F.col("target")).cast("long").alias("top_id"),
        (cycle | (F.col("status") == BROKEN)).alias("broken"),
    )


def managers_above(staffs: DataFrame) -> DataFrame:
    """Every pair of a staff_id and a manager_id from whom it is led, at any depth.

    Each round joins the pairs with themselves, so that their reach doubles, and
    ends when it adds none. In a cycle everyone is led by everyone.
    """
    shared_root(staffs.sparkSession)
    known = staffs.select(F.col("staff_id").alias("manager_id"))
    pairs = staffs.select("staff_id", "manager_id").join(known, "manager_id", "left_semi").select("staff_id", "manager_id").distinct().checkpoint()
    before, now = -1, pairs.count()
    while now > before:
        further = pairs.withColumnRenamed("manager_id", "via").join(pairs.withColumnRenamed("staff_id", "via"), "via").drop("via")
        pairs = pairs.unionByName(further).distinct().checkpoint()
        before, now = now, pairs.count()
    return pairs


# Reference SQL (DuckDB dialect): the same walk as a recursive query.
STAFF_MANAGEMENT_CHAIN_SQL = """
WITH RECURSIVE walk AS (
    SELECT staff_id AS start, staff_id AS cur, manager_id AS mgr, 0 AS levels, [staff_id] AS path FROM bike_staffs
    UNION ALL
    SELECT w.start, s.staff_id, s.manager_id, w.levels + 1, list_append(w.path, s.staff_id)
    FROM walk w JOIN bike_staffs s ON s.staff_id = w.mgr
    WHERE NOT list_contains(w.path, s.staff_id)
), last AS (
    SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY start ORDER BY levels DESC) = 1
)
SELECT start AS staff_id,
       CAST(CASE WHEN mgr IS NOT NULL AND list_contains(path, mgr) THEN NULL ELSE levels END AS INTEGER) AS levels,
       CASE WHEN mgr IS NOT NULL AND list_contains(path, mgr) THEN NULL ELSE cur END AS top_id,
       mgr IS NOT NULL AS broken
FROM last
"""
