"""Follow-graph operators: edge cleaning, neighbourhoods, mutual links, ranks and clusters.

Edges are distinct (follower, followee) pairs without self-edges.  A celebrity
account can be the followee of a large share of all edges, so no operator here
puts one account's edges in one task: degrees aggregate partially on the map
side, and capped neighbourhoods rank in two salted stages.  Operators that start
from seeds take the raw ``follows`` rows and keep those that touch a seed before
they remove repeats.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botscope.functions.times import parse_iso_time
from botscope.operators.topics import DEFAULT_CAP, keyword_pairs, newest_rows, one_row_per, top_n_per_group
from botscope.session import kept_partitioning, stored, written

log = logging.getLogger(__name__)

RELATIONS = ("followers", "following", "timeline")

# Most labels that are broadcast in one round of finding components.
HOT_LABELS = 10_000


def edge_pairs(follows: DataFrame) -> DataFrame:
    """Distinct (follower_id, followee_id) pairs without self-edges."""
    e = follows.where(F.col("follower_id") != F.col("followee_id"))
    return e.select("follower_id", "followee_id").distinct()


def in_degrees(edges: DataFrame) -> DataFrame:
    """Distinct followers per followee (``degree``)."""
    return edges.groupBy("followee_id").agg(F.count(F.lit(1)).alias("degree"))


def degree_histogram(degrees: DataFrame) -> DataFrame:
    """Followees per power-of-two degree bucket: bucket = floor(log2(degree)).

    The bucket is the binary length of the degree minus one, exact for every
    integer (a floating-point log can land just below a power of two).
    """
    bucket = (F.length(F.bin("degree")) - 1).cast("int")
    return degrees.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.min("degree").alias("min_degree"),
        F.max("degree").alias("max_degree"),
    )


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs (account_a < account_b) with edges in both directions.

    Each edge is keyed by its ordered pair and direction; a pair is mutual when
    both directions occur.  One aggregation, no self-join of the edge table.
    """
    a, b = F.col("follower_id"), F.col("followee_id")
    keyed = edges.select(F.least(a, b).alias("account_a"), F.greatest(a, b).alias("account_b"), (a < b).alias("forward"))
    per_pair = keyed.groupBy("account_a", "account_b").agg(F.count_distinct("forward").alias("directions"))
    return per_pair.where(F.col("directions") == 2).select("account_a", "account_b")


def seeds_of(selected: DataFrame) -> DataFrame:
    """Distinct (keyword, seed_id) authors of a keyword selection."""
    return selected.where(F.col("author_id").isNotNull()).select("keyword", F.col("author_id").alias("seed_id")).distinct()


def with_profile(rel: DataFrame, accounts: DataFrame, id_col: str = "related_id") -> DataFrame:
    """Keep rows whose related account has a fetched profile."""
    ids = accounts.select(F.col("id").alias("_account_id")).distinct()
    return rel.join(ids, rel[id_col] == ids["_account_id"], "left_semi")


def _other_ends(follows: DataFrame, relation: str) -> DataFrame:
    """(seed_id, related_id, at) of one direction: an account's followers, or those it follows."""
    seed, related = {"followers": ("followee_id", "follower_id"), "following": ("follower_id", "followee_id")}[relation]
    links = follows.where(F.col("follower_id") != F.col("followee_id"))
    return links.select(F.col(seed).alias("seed_id"), F.col(related).alias("related_id"), F.col("followed_at").alias("at"))


def account_relation(seeds: DataFrame, follows: DataFrame, relation: str, distinct: bool = True) -> DataFrame:
    """(keyword, seed_id, related_id, at = latest known follow time) of each seed's followers or followees.

    ``distinct=False`` leaves repeated edges in, for sketches that ignore them.
    """
    touching = _other_ends(follows, relation).join(seeds, "seed_id")
    if not distinct:
        return touching.select("keyword", "seed_id", "related_id", "at")
    return touching.groupBy("keyword", "seed_id", "related_id").agg(F.max("at").alias("at"))


def timeline_relation(seeds: DataFrame, posts: DataFrame) -> DataFrame:
    """(keyword, seed_id, related_id = post id, at = post time) of posts written by each seed.

    A copy of a post may lack its author, so copies without one are merged too.
    """
    rows = posts.select("id", F.col("user.id").alias("author_id"), parse_iso_time(F.col("date")).alias("at"))
    writers = seeds.select(F.col("seed_id").alias("_writer")).distinct()
    near = rows.join(writers, rows["author_id"] == writers["_writer"], "left")
    near = near.where(F.col("_writer").isNotNull() | F.col("author_id").isNull()).drop("_writer")
    written_by = one_row_per(near, ["id"]).withColumnsRenamed({"id": "related_id", "author_id": "seed_id"})
    return written_by.join(seeds, "seed_id").select("keyword", "seed_id", "related_id", "at")


def relations(seeds: DataFrame, follows: DataFrame, accounts: DataFrame, posts: DataFrame) -> DataFrame:
    """All three uncapped relations of each seed as (keyword, seed_id, relation, related_id, at).

    Related accounts must have a fetched profile; posts written by a seed form its timeline.
    """
    sides = [
        with_profile(account_relation(seeds, follows, name), accounts).withColumn("relation", F.lit(name))
        for name in ("followers", "following")
    ]
    timeline = timeline_relation(seeds, posts).withColumn("relation", F.lit("timeline"))
    every = sides[0].unionByName(sides[1]).unionByName(timeline)
    return every.select("keyword", "seed_id", "relation", "related_id", "at")


def cap_relation(rel: DataFrame, cap: int = DEFAULT_CAP, group: tuple[str, ...] = ("keyword", "seed_id")) -> DataFrame:
    """Newest ``cap`` rows per group: NULL times last, ties by larger related id."""
    order = [F.col("at").desc_nulls_last(), F.col("related_id").desc()]
    return top_n_per_group(newest_rows(rel, group, "at", cap), list(group), order, cap, salt_col="related_id")


def capped_neighbourhoods(rel: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Every relation capped per seed, as (keyword, seed_id, relation, related_id)."""
    capped = cap_relation(rel, cap, ("keyword", "seed_id", "relation"))
    return capped.select("keyword", "seed_id", "relation", "related_id")


def neighbourhood_sizes(seeds: DataFrame, rel: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Uncapped relation sizes per seed, and whether any relation exceeds the cap."""
    sizes = rel.groupBy("keyword", "seed_id").agg(*[F.count_if(F.col("relation") == n).alias(n) for n in RELATIONS])
    out = seeds.join(sizes, ["keyword", "seed_id"], "left")
    counts = [F.coalesce(F.col(n), F.lit(0).cast("bigint")).alias(n) for n in RELATIONS]
    out = out.select("keyword", "seed_id", *counts)
    return out.withColumn("capped", F.greatest(*[F.col(n) for n in RELATIONS]) > cap)


def audience_overlap(seeds: DataFrame, follows: DataFrame) -> DataFrame:
    """Shared followers and Jaccard similarity of the audiences of each keyword pair."""
    followers = _other_ends(follows, "followers").join(seeds, "seed_id")
    audience = followers.select("keyword", F.col("related_id").alias("account_id")).distinct()
    sizes = audience.groupBy("keyword").agg(F.count(F.lit(1)).alias("n"))
    shared = keyword_pairs(audience, "account_id")
    sa = sizes.select(F.col("keyword").alias("keyword_a"), F.col("n").alias("n_a"))
    sb = sizes.select(F.col("keyword").alias("keyword_b"), F.col("n").alias("n_b"))
    out = shared.join(sa, "keyword_a").join(sb, "keyword_b")
    return out.select(
        "keyword_a",
        "keyword_b",
        F.col("items").alias("shared"),
        (F.col("items") / (F.col("n_a") + F.col("n_b") - F.col("items"))).alias("jaccard"),
    )


def two_hop_reach(seed_ids: DataFrame, follows: DataFrame) -> DataFrame:
    """Accounts reached from the seeds through who they follow, with the smallest hop count (1 or 2)."""
    s = seed_ids.select(F.col("seed_id").alias("_seed")).distinct()
    pairs = follows.select("follower_id", "followee_id")
    hop1 = pairs.join(s, pairs["follower_id"] == s["_seed"], "inner").select(F.col("followee_id").alias("account_id")).distinct()
    frontier = hop1.select(F.col("account_id").alias("_via"))
    hop2 = pairs.join(frontier, pairs["follower_id"] == frontier["_via"], "inner").select(
        F.col("followee_id").alias("account_id")
    )
    reached = hop1.select("account_id", F.lit(1).alias("hops")).unionByName(hop2.select("account_id", F.lit(2).alias("hops")))
    best = reached.groupBy("account_id").agg(F.min("hops").cast("int").alias("hops"))
    return best.join(s, best["account_id"] == s["_seed"], "left_anti")


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 500,
) -> DataFrame:
    """PageRank of every node over follow edges (rank flows from follower to followee).

    Ranks sum to 1; nodes without outgoing edges spread their rank evenly over
    all nodes.  Iterates until no rank moves by more than ``tolerance`` times
    its value, and raises when ``max_iterations`` steps do not suffice.

    Edges are partitioned and sorted by follower once and stay where they are; a step shuffles
    only the sums that each task has for the accounts it reaches.
    """
    with kept_partitioning(edges.sparkSession):
        return _settled_ranks(edges, damping, tolerance, max_iterations)


def _settled_ranks(edges: DataFrame, damping: float, tolerance: float, max_iterations: int) -> DataFrame:
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = edges.select(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"))
    pairs = stored(pairs.repartition(parts, "src").sortWithinPartitions("src"))
    followees = pairs.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    ends = followees.select(F.col("src").alias("node"), "deg").unionByName(pairs.select(F.col("dst").alias("node")).distinct(), allowMissingColumns=True)
    nodes = stored(ends.groupBy("node").agg(F.max("deg").alias("deg")))
    n, dangling = nodes.select(F.count(F.lit(1)), F.count_if(F.col("deg").isNull())).first()
    if n == 0:
        return nodes.select(F.col("node").alias("account_id"), F.lit(None).cast("double").alias("rank"))
    ranks, dangling = nodes.withColumn("rank", F.lit(1.0 / n)), dangling / n
    for step in range(1, max_iterations + 1):
        given = ranks.where("deg IS NOT NULL").select(F.col("node").alias("src"), (F.col("rank") / F.col("deg")).alias("given"))
        inflow = pairs.join(given, "src").groupBy(F.col("dst").alias("node")).agg(F.sum("given").alias("inflow"))
        rank = (1.0 - damping) / n + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling / n))
        new = stored(ranks.join(inflow, "node", "left").select("node", "deg", rank.alias("rank"), F.col("rank").alias("_old")))
        # One pass gives both the convergence test and the next step's dangling mass.
        moved, dangling = new.select(
            F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")),
            F.coalesce(F.sum(F.when(F.col("deg").isNull(), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = new.drop("_old")
        if moved is None or moved <= tolerance:
            log.info("pagerank converged after %d steps", step)
            break
    else:
        raise RuntimeError(f"pagerank did not reach {tolerance} within {max_iterations} steps")
    return ranks.select(F.col("node").alias("account_id"), "rank")


def _label_of_label(labels: DataFrame, accounts: int) -> DataFrame:
    """Give every node the label that its label has, if that is smaller.

    Only labels that have a smaller one are looked up.  One that at least a
    ``1 / HOT_LABELS`` share of all nodes carries is broadcast (there can be no more than
    HOT_LABELS of them), so the nodes of a giant component stay where they are.
    """
    own = labels.select(F.col("node").alias("_from"), F.col("label").alias("_to")).where("_to < _from")
    carried = labels.groupBy(F.col("label").alias("_from")).agg(F.count(F.lit(1)).alias("_nodes"))
    steps = written(own.join(carried, "_from"), "label-steps")
    is_hot = F.col("_nodes") * HOT_LABELS >= accounts
    hot = steps.where(is_hot).select(F.col("_from").alias("label"), F.col("_to").alias("_hot"))
    rest = steps.where(~is_hot).select(F.col("_from").alias("_key"), F.lit(False).alias("_found"), "_to")
    # A node whose label was found meets nothing in the second join, and is spread by its own id there.
    looked_up = labels.join(F.broadcast(hot), "label", "left").withColumns(
        {"_found": F.col("_hot").isNotNull(), "_key": F.when(F.col("_hot").isNull(), F.col("label")).otherwise(F.col("node"))}
    )
    return looked_up.join(rest, ["_key", "_found"], "left").select(
        "node", F.coalesce("_hot", "_to", "label").alias("label"), *[c for c in labels.columns if c not in ("node", "label")]
    )


def connected_components(links: DataFrame, a: str = "account_a", b: str = "account_b") -> DataFrame:
    """Label every linked account with the smallest account id of its connected component.

    Minimum-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label.  Rounds stop when no label changes.  Returns (account_id, component_id).
    """
    und = links.select(F.col(a).alias("src"), F.col(b).alias("dst")).unionByName(
        links.select(F.col(b).alias("src"), F.col(a).alias("dst"))
    )
    und = written(und, "links")
    labels = und.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("label")).withColumnRenamed("src", "node")
    labels = written(labels, "labels")
    accounts = labels.count()
    step = 0
    while True:
        step += 1
        nbr = und.join(labels.select(F.col("node").alias("src"), "label"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.min("label").alias("nbr_label")
        )
        spread = labels.join(nbr, "node", "left").select(
            "node", F.least("label", F.coalesce("nbr_label", F.col("label"))).alias("label"), F.col("label").alias("_old")
        )
        jumped = written(_label_of_label(written(spread, "spread-labels"), accounts), "labels")
        settled = jumped.where(F.col("label") != F.col("_old")).isEmpty()
        labels = jumped.drop("_old")
        if settled:
            log.info("components settled after %d rounds", step)
            break
    return labels.select(F.col("node").alias("account_id"), F.col("label").alias("component_id"))


def spread_trust(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """(account_id, links, trust): trust of seeds after a short walk over mutual links, per link.

    ``links`` holds unordered pairs (account_a, account_b), ``seeds`` account ids.  The seeds
    share a trust of 1.  In each round every account keeps half of its own and hands the
    other half on in equal parts.  The number of rounds is the binary logarithm of the
    number of accounts, rounded up: enough to reach the accounts that people really
    know, too few to seep through the few links into a ring of fakes.
    """
    with kept_partitioning(links.sparkSession):
        return _walked_trust(links, seeds)


def _walked_trust(links: DataFrame, seeds: DataFrame) -> DataFrame:
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a, b = F.col("account_a"), F.col("account_b")
    both_ways = F.explode(F.array(F.struct(a.alias("src"), b.alias("dst")), F.struct(b.alias("src"), a.alias("dst"))))
    und = stored(links.select(both_ways.alias("_l")).select("_l.*").repartition(parts, "src"))
    nodes = und.groupBy("src").agg(F.count(F.lit(1)).alias("links")).withColumnRenamed("src", "account_id")
    nodes = stored(nodes.join(seeds.select("account_id", F.lit(True).alias("seed")).distinct(), "account_id", "left"))
    n, trusted = nodes.agg(F.count(F.lit(1)), F.count("seed")).first()
    start = F.when(F.col("seed"), F.lit(1.0 / max(trusted, 1)) / F.col("links")).otherwise(F.lit(0.0))
    # Trust per link is what an account hands on, so the links need no weights.
    now = nodes.select("account_id", "links", start.alias("trust"))
    for _ in range((n - 1).bit_length() if trusted else 0):
        given = now.where("trust > 0").select(F.col("account_id").alias("src"), "trust")
        taken = und.join(given, "src").groupBy(F.col("dst").alias("account_id")).agg(F.sum("trust").alias("taken"))
        kept = F.col("trust") / 2 + F.coalesce("taken", F.lit(0.0)) / (2 * F.col("links"))
        now = stored(now.join(taken, "account_id", "left").select("account_id", "links", kept.alias("trust")))
    return now


def component_sizes(components: DataFrame) -> DataFrame:
    """Add the size of each account's component."""
    sizes = components.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component_id").select("account_id", "component_id", "size")
