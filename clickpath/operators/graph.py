"""Identity stitching: tracker users linked through shared devices or business ids.

The graph is bipartite: tracker users on one side, devices and business ids
on the other, with an edge for every (device, user) pair seen in a valid event
and every (user, business id) pair of a successful identity.  Each connected
component is one person, named by its smallest tracker user id.

Components are found by min-label propagation over edge tables, two
half-steps per round (nodes to their users, users to their nodes) with
pointer jumping (a user takes the label of its label), until no label
changes; after the first round only changed labels are sent.  Edges are
de-duplicated first, so a user with a tenth of all events contributes only
their distinct pairs, and edges to devices or ids of a single user are
dropped, since they link nobody.  Every round writes its labels to the
shared folder, which cuts the lineage: a lost executor re-runs one round,
not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.sources.workspace import new_folder


def user_nodes(events: DataFrame, identities: DataFrame) -> DataFrame:
    """Distinct ``(user, node)`` pairs; ``node`` is ``d:<device>``, ``b:<business id>`` or null.

    Every non-empty tracker user of a valid event or a successful identity
    appears, with a null node when the event's device or the decrypted id is
    empty, so one table yields both the user list and the edges.
    """
    from_events = events.where(F.col("outer_user_id") != "").select(
        F.col("outer_user_id").alias("user"),
        F.when(F.col("device_id") != "", F.concat(F.lit("d:"), "device_id")).alias("node"),
    )
    from_ids = identities.where(F.col("decrypt_ok") & (F.col("outer_user_id") != "")).select(
        F.col("outer_user_id").alias("user"),
        F.when(F.col("biz_user_id") != "", F.concat(F.lit("b:"), "biz_user_id")).alias("node"),
    )
    return from_events.unionByName(from_ids).distinct()


def connected_users(spark: SparkSession, users: DataFrame, edges: DataFrame, folder: str | None = None) -> DataFrame:
    """``user, group_id``: the smallest user id of each user's connected component.

    ``users`` lists every user node (one column ``user``); users without edges
    form components of their own.  ``edges`` should be a stored table: every
    round reads it again.

    Propagation is semi-naive: a round sends only the labels that changed in
    the previous one (users to their nodes, then nodes to their users), so
    late rounds touch a small share of the edges.  Each round stores the
    user and node labels, which cuts the lineage.
    """
    folder = folder or new_folder(spark, "components")
    labels = users.select("user").distinct().withColumn("label", F.col("user"))
    labels.write.parquet(f"{folder}/users-0")
    labels = spark.read.parquet(f"{folder}/users-0")
    nodes = edges.groupBy("node").agg(F.min("user").alias("label"))
    nodes.write.parquet(f"{folder}/nodes-0")
    nodes = spark.read.parquet(f"{folder}/nodes-0")
    changed_nodes = nodes
    step = 0
    while True:
        step += 1
        offers = (
            edges.join(changed_nodes, "node")
            .groupBy("user")
            .agg(F.min("label").alias("offer"))
        )
        labels.join(offers, "user", "left").select(
            "user",
            F.col("label").alias("_old"),
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
        ).write.parquet(f"{folder}/spread-{step}")
        spread = spark.read.parquet(f"{folder}/spread-{step}")
        # Pointer jumping: a user adopts the label of its label, which is itself
        # a user; chains of labels then halve every round.  Everyone in a large
        # component joins on one label: both sides are stored tables, so
        # adaptive execution can split that key.
        target = spread.select(F.col("user").alias("_t"), F.col("label").alias("_tl"))
        jumped = spread.join(target, F.col("label") == F.col("_t"), "left").select(
            "user", "_old", F.least(F.col("label"), F.coalesce(F.col("_tl"), F.col("label"))).alias("label")
        )
        jumped.write.parquet(f"{folder}/users-{step}")
        stored = spark.read.parquet(f"{folder}/users-{step}")
        labels = stored.select("user", "label")
        changed_users = stored.where(F.col("label") < F.col("_old")).select("user", "label")
        if changed_users.isEmpty():
            return labels.select("user", F.col("label").alias("group_id"))
        candidates = (
            edges.join(changed_users, "user")
            .groupBy("node")
            .agg(F.min("label").alias("_cand"))
        )
        updated = nodes.join(candidates, "node", "left").select(
            "node",
            F.col("label").alias("_old"),
            F.least(F.col("label"), F.coalesce(F.col("_cand"), F.col("label"))).alias("label"),
        )
        updated.write.parquet(f"{folder}/nodes-{step}")
        stored_nodes = spark.read.parquet(f"{folder}/nodes-{step}")
        nodes = stored_nodes.select("node", "label")
        changed_nodes = stored_nodes.where(F.col("label") < F.col("_old")).select("node", "label")
        if changed_nodes.isEmpty():
            return labels.select("user", F.col("label").alias("group_id"))


def shared_edges(spark: SparkSession, edges: DataFrame, folder: str) -> DataFrame:
    """Edges whose node belongs to at least two users.

    A device or business id seen with one user only never links two users,
    so it can be dropped before the iterative part.  The shared nodes are
    stored first, so that a node with very many users can be split in the join.
    """
    degree = edges.groupBy("node").agg(F.count(F.lit(1)).alias("_users"))
    degree.where(F.col("_users") >= 2).select("node").write.parquet(f"{folder}/shared_nodes")
    return edges.join(spark.read.parquet(f"{folder}/shared_nodes"), "node", "left_semi")


def stitch(spark: SparkSession, events: DataFrame, identities: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per non-empty tracker user: ``outer_user_id, group_id, group_size``.

    Users are those of valid events and of successful identities.  Only users
    with an edge to a shared node take part in label propagation; every other
    user is a group of one.  The inputs are read once, into a stored table of
    (user, node) pairs.
    """
    folder = folder or new_folder(spark, "stitch")
    user_nodes(events, identities).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    edges_path = f"{folder}/shared_edges"
    shared_edges(spark, pairs.where(F.col("node").isNotNull()), folder).write.parquet(edges_path)
    edges = spark.read.parquet(edges_path)
    users = pairs.select("user").distinct()
    linked = connected_users(spark, edges.select("user"), edges, f"{folder}/rounds")
    users.join(linked, "user", "left").select(
        "user", F.coalesce(F.col("group_id"), F.col("user")).alias("group_id")
    ).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")).write.parquet(f"{folder}/sizes")
    return groups.join(spark.read.parquet(f"{folder}/sizes"), "group_id").select(
        F.col("user").alias("outer_user_id"), "group_id", "group_size"
    )
