"""Graph analytics over the bipartite graph of users and the artists they play.

The edges are distinct (user, artist) pairs of song plays. None of the jobs
builds a user-user or artist-artist edge list: a heavy account that plays
thousands of artists would turn into millions of pairs. Instead each iteration
passes values along the bipartite edges (two joins and two aggregations), so
the work per iteration is linear in the number of edges. Iterations cut their
lineage with reliable checkpoints in the cluster's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.operators.components import connected_components
from playstar.operators.popularity import PLAY_PAGE
from playstar.session import checkpoint_root, stored


def listening_edges(events: DataFrame) -> DataFrame:
    """Distinct (user_id, artist) pairs of song plays with a user and an artist."""
    plays = events.where((F.col("page") == PLAY_PAGE) & F.col("userId").isNotNull() & F.col("artist").isNotNull())
    return plays.select(F.col("userId").alias("user_id"), "artist").distinct()


def _materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and continue from the written copy.

    The rows are cached while the checkpoint is written, so the plan runs once.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def listener_components(events: DataFrame) -> DataFrame:
    """Connected components of the user-artist graph, labelled by their smallest user id.

    Each user is linked to the smallest user id of every artist they play, which
    connects the same users with one link per bipartite edge.
    """
    edges = _materialize(listening_edges(events))
    hubs = edges.groupBy("artist").agg(F.min("user_id").alias("hub"))
    groups = connected_components(edges.join(hubs, "artist").select("user_id", "hub"))
    users = edges.select("user_id").distinct()
    labels = users.join(groups, F.col("user_id") == F.col("node"), "left").select(
        "user_id", F.coalesce("component", "user_id").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_users"))
    return labels.join(sizes, "component").select("user_id", "component", "component_users")


def artist_colisten_rank(
    events: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Weighted PageRank of artists linked by shared listeners.

    w(a, b) is the number of users who played both a and b. Writing
    W(b) = sum_c w(b, c) = sum over b's users u of (|S(u)| - 1), the update

        r'(a) = (1 - d)/N + d * (sum_b r(b) w(b, a) / W(b) + dangling mass / N)

    factors through the users: with x(b) = r(b) / W(b) and T(u) = sum of x over
    u's artists, sum_b r(b) w(b, a) / W(b) = sum over a's users of T(u), minus
    deg(a) * x(a). Each iteration is therefore two passes over the bipartite
    edges. Iterates until no rank moves by more than ``tolerance``.

    Artists go by number, and the edges are laid out twice, by artist and by user, so that an
    iteration moves sums only. Artists without co-listeners have their final rank from the
    start. The others start near theirs: a walk without jumps visits b in proportion to W(b).
    """
    spark: SparkSession = events.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = stored(listening_edges(events), "listeners")
    names = stored(pairs.select("artist").distinct().withColumn("node", F.monotonically_increasing_id()), "artists")
    by_user = _materialize(pairs.join(names, "artist").select("user_id", "node").repartition(parts, "user_id"))
    by_artist = _materialize(by_user.repartition(parts, "node"))
    user_degree = by_user.groupBy("user_id").agg(F.count(F.lit(1)).alias("k"))
    artists = _materialize(
        by_user.join(user_degree, "user_id")
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("deg"), F.sum(F.col("k") - 1).cast("double").alias("w_out"))
        .repartition(parts, "node")
    )
    n, alone, weight = artists.agg(F.count(F.lit(1)), F.count_if(F.col("w_out") == 0), F.sum("w_out")).first()
    if n == 0:
        return spark.createDataFrame([], "artist string, rank double")
    base = (1.0 - damping) / (n - damping * alone)
    share = damping * (1.0 - alone * base) / (weight or 1.0)
    ranks = artists.withColumn("rank", F.lit(base) + F.lit(share) * F.col("w_out"))
    x = F.when(F.col("w_out") > 0, F.col("rank") / F.col("w_out")).otherwise(0.0)
    while True:
        per_user = by_artist.join(ranks.select("node", x.alias("x")), "node").groupBy("user_id").agg(F.sum("x").alias("t"))
        inflow = by_user.join(per_user, "user_id").groupBy("node").agg(F.sum("t").alias("y"))
        moved = F.lit(base) + F.lit(damping) * (F.col("y") - F.col("deg") * x)
        updated = _materialize(ranks.join(inflow, "node").select("node", "deg", "w_out", "rank", moved.alias("new_rank")))
        delta = updated.agg(F.max(F.abs(F.col("new_rank") - F.col("rank")))).first()[0]
        ranks = updated.select("node", "deg", "w_out", F.col("new_rank").alias("rank"))
        if delta <= tolerance:
            return ranks.join(names, "node").select("artist", "rank")


def listener_communities(events: DataFrame, least_gain: float = 1e-5) -> DataFrame:
    """Communities of users by modularity label propagation on the user-artist graph.

    Edge weights are play counts. Each round first relabels artists, then users
    (the bipartite label propagation of Barber and Clark): a node takes the
    neighbouring label L that maximises

        (weight of its edges to nodes labelled L) - (its degree) * D(L) / m

    where D(L) is the total degree of the other side's nodes labelled L and m
    the total edge weight. The second term is the expected weight under a
    degree-preserving null model, so unlike plain label propagation one large
    label does not absorb everyone. Ties go to the smallest label. No round lowers
    the modularity; they end when one raises it by no more than ``least_gain``.
    Labels are user ids.
    """
    plays = events.where((F.col("page") == PLAY_PAGE) & F.col("userId").isNotNull() & F.col("artist").isNotNull())
    edges = _materialize(
        plays.groupBy(F.col("userId").alias("user_id"), "artist").agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    total = edges.agg(F.sum("w")).first()[0] or 1.0
    user_deg = edges.groupBy("user_id").agg(F.sum("w").alias("d"))
    artist_deg = edges.groupBy("artist").agg(F.sum("w").alias("d"))
    labels = _materialize(user_deg.select("user_id", F.col("user_id").alias("label"), "d"))
    best = F.struct(-F.col("score"), F.col("label"))

    def relabel(node: str, node_deg: DataFrame, other_labels: DataFrame, other: str) -> DataFrame:
        label_deg = other_labels.groupBy("label").agg(F.sum("d").alias("label_d"))
        votes = (
            edges.join(other_labels.select(other, "label"), other)
            .groupBy(node, "label")
            .agg(F.sum("w").alias("w_l"))
            .join(label_deg, "label")
            .join(node_deg, node)
            .withColumn("score", F.col("w_l") - F.col("d") * F.col("label_d") / F.lit(total))
        )
        return votes.groupBy(node).agg(F.min_by("label", best).alias("label"), F.first("d").alias("d"), F.max("score").alias("score"))

    before = float("-inf")
    while True:
        artist_labels = relabel("artist", artist_deg, labels.select(F.col("user_id"), "label", "d"), "user_id")
        labels = _materialize(relabel("user_id", user_deg, artist_labels, "artist"))
        modularity = (labels.agg(F.sum("score")).first()[0] or 0.0) / total
        if modularity <= before + least_gain:
            break
        before = modularity
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_users"))
    return labels.join(sizes, "label").select("user_id", F.col("label").alias("community"), "community_users")


def similar_listeners(
    events: DataFrame, min_songs: int = 10, bands: int = 120, rows_per_band: int = 4, report_at: float = 0.5
) -> DataFrame:
    """Pairs of users whose sets of (song, artist) pairs have Jaccard similarity of at least ``report_at``.

    Candidates come from MinHash locality-sensitive hashing: for each of
    ``bands`` bands a user gets a signature from ``rows_per_band`` min-hashes
    of their set, and users sharing a band signature become candidates. A pair
    with similarity J is a candidate with probability 1 - (1 - J**4)**120, which
    misses a pair at J = 0.6 about once in 17 million, while pairs below J = 0.2
    rarely qualify. Every candidate's
    similarity is then computed exactly from the sets, so ``jaccard_est`` is the
    exact value. Only users with at least ``min_songs`` pairs take part.
    """
    plays = events.where(
        (F.col("page") == PLAY_PAGE)
        & F.col("userId").isNotNull()
        & F.col("song").isNotNull()
        & F.col("artist").isNotNull()
    )
    sets = plays.select(F.col("userId").alias("user_id"), "song", "artist").distinct()
    sizes = sets.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_songs)
    members = _materialize(sets.join(sizes.select("user_id"), "user_id", "left_semi"))
    band = F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band")
    hashed = members.select("user_id", "song", "artist", band).select(
        "user_id",
        "band",
        *[
            F.xxhash64(F.col("band") * rows_per_band + j, F.col("song"), F.col("artist")).alias(f"h{j}")
            for j in range(rows_per_band)
        ],
    )
    signatures = hashed.groupBy("user_id", "band").agg(
        *[F.min(f"h{j}").alias(f"m{j}") for j in range(rows_per_band)]
    ).select("user_id", "band", F.xxhash64("band", *[f"m{j}" for j in range(rows_per_band)]).alias("sig"))
    left = signatures.select(F.col("user_id").alias("user_a"), "band", "sig")
    right = signatures.select(F.col("user_id").alias("user_b"), "band", "sig")
    candidates = _materialize(
        left.join(right, ["band", "sig"]).where(F.col("user_a") < F.col("user_b")).select("user_a", "user_b").distinct()
    )
    a_items = members.select(F.col("user_id").alias("user_a"), "song", "artist")
    b_items = members.select(F.col("user_id").alias("user_b"), "song", "artist")
    overlap = (
        candidates.join(a_items, "user_a")
        .join(b_items, ["user_b", "song", "artist"])
        .groupBy("user_a", "user_b")
        .agg(F.count(F.lit(1)).alias("inter"))
    )
    size_a = sizes.select(F.col("user_id").alias("user_a"), F.col("n").alias("na"))
    size_b = sizes.select(F.col("user_id").alias("user_b"), F.col("n").alias("nb"))
    scored = overlap.join(size_a, "user_a").join(size_b, "user_b").select(
        "user_a",
        "user_b",
        (F.col("inter") / (F.col("na") + F.col("nb") - F.col("inter"))).cast("double").alias("jaccard_est"),
    )
    return scored.where(F.col("jaccard_est") >= F.lit(report_at))
