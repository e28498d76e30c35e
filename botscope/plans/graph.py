"""Follow-graph jobs: neighbourhood expansion of keyword authors and graph reports.

Seeds are the authors of the keyword selection, one per (keyword, author).  The
expansion lists each seed's followers, followees and own posts, capped per
seed; the reports measure degrees, mutual links, reach, overlap, rank and
clusters over the cleaned edge set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botscope.operators.graph import (
    account_relation,
    audience_overlap,
    capped_neighbourhoods,
    component_sizes,
    connected_components,
    degree_histogram,
    edge_pairs,
    in_degrees,
    mutual_pairs,
    neighbourhood_sizes,
    relations,
    pagerank,
    seeds_of,
    two_hop_reach,
)
from botscope.operators.topics import DEFAULT_CAP
from botscope.plans.topics import SELECT_TOPIC_TWEETS_SQL, topic_selection
from botscope.session import fresh_path, use_utc, written
from botscope.sources.dumps import write_neighbourhoods
from botscope.sources.snapshots import read_snapshot
from botscope.sources.tables import read_table

# Quantiles of the follower-degree report and the sketch accuracy behind them
# (rank error at most 1/accuracy of the followee count).
DEGREE_QUANTILES = (0.5, 0.9, 0.99, 0.999)
DEGREE_ACCURACY = 10_000


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def _seeds(spark: SparkSession, tables_dir: str, selection_cap: int = DEFAULT_CAP) -> DataFrame:
    """Keyword authors of the keyword selection, written once as a table.

    The keyword search then runs once per job, and Spark knows the table's size:
    it broadcasts a small seed set and shuffles a large one.
    """
    return written(seeds_of(topic_selection(spark, tables_dir, selection_cap)), "seeds")


def _relations(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    seeds = _seeds(spark, tables_dir)
    rels = relations(
        seeds,
        _table(spark, tables_dir, "follows"),
        _table(spark, tables_dir, "accounts"),
        _table(spark, tables_dir, "posts"),
    )
    return seeds, rels


def expand_authors(spark: SparkSession, tables_dir: str, dst: str | None = None, cap: int = DEFAULT_CAP) -> DataFrame:
    """Followers, followees and posts of each keyword author, capped per seed and relation.

    Stored as one table per relation, each partitioned by keyword with the seed
    id kept as a column; returns the stored rows.
    """
    dst = dst or fresh_path(spark, "neighbourhoods")
    _, rels = _relations(spark, tables_dir)
    write_neighbourhoods(capped_neighbourhoods(rels, cap), dst)
    stored = read_snapshot(spark, dst, "seed_id bigint, related_id bigint, relation string, keyword string")
    return stored.select("keyword", "seed_id", "relation", "related_id")


def seed_neighbourhood_sizes(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Uncapped follower, following and timeline sizes per seed, flagged where the cap cuts."""
    seeds, rels = _relations(spark, tables_dir)
    return neighbourhood_sizes(seeds, rels, cap)


def approx_distinct_followers_per_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct followers of each seed (profile not required), from HyperLogLog sketches."""
    rel = account_relation(_seeds(spark, tables_dir), _table(spark, tables_dir, "follows"), "followers", distinct=False)
    return rel.groupBy("keyword", "seed_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("related_id", 14)).cast("double").alias("followers_estimate")
    )


def follower_overlap_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared audience and Jaccard similarity for each pair of keywords."""
    return audience_overlap(_seeds(spark, tables_dir), _table(spark, tables_dir, "follows"))


def two_hop_following(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts within two follow hops of any keyword author, with the smallest hop count."""
    seeds = _seeds(spark, tables_dir).select("seed_id")
    return two_hop_reach(seeds, _table(spark, tables_dir, "follows"))


def mutual_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unordered account pairs that follow each other."""
    return mutual_pairs(edge_pairs(_table(spark, tables_dir, "follows")))


def mutual_follow_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected clusters of mutual follows: smallest member id and size per account."""
    links = mutual_pairs(edge_pairs(_table(spark, tables_dir, "follows")))
    return component_sizes(connected_components(links))


def follower_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every account in the follow graph (damping 0.85)."""
    return pagerank(edge_pairs(_table(spark, tables_dir, "follows")))


def in_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Followees per power-of-two bucket of their distinct follower count."""
    return degree_histogram(in_degrees(edge_pairs(_table(spark, tables_dir, "follows"))))


def approx_follower_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of distinct followers per followed account."""
    deg = in_degrees(edge_pairs(_table(spark, tables_dir, "follows")))
    qs = F.array(*[F.lit(q) for q in DEGREE_QUANTILES])
    est = deg.agg(F.percentile_approx("degree", qs, DEGREE_ACCURACY).alias("d"))
    pairs = F.arrays_zip(qs.alias("q"), F.col("d").alias("degree"))
    return est.select(F.explode(pairs).alias("p")).select(F.col("p.q").alias("q"), F.col("p.degree").cast("bigint").alias("degree"))


def observed_vs_claimed_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claimed follower count of each fetched account beside the follower edges collected."""
    accounts = _table(spark, tables_dir, "accounts")
    deg = in_degrees(edge_pairs(_table(spark, tables_dir, "follows")))
    j = accounts.join(deg, accounts["id"] == deg["followee_id"], "left")
    observed = F.coalesce(F.col("degree"), F.lit(0).cast("bigint"))
    return j.select(
        F.col("id"),
        F.col("followersCount").alias("claimed"),
        observed.alias("observed"),
        F.when(F.col("followersCount") != 0, observed / F.col("followersCount")).alias("coverage"),
    )


def follower_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Followers gained, lost and held per account and month in which any came or went.

    Follows of unknown start count as held from the beginning, never as gained.
    Starting a running follow, or ending one that is not running, changes nothing.
    """
    pair = [F.col("followee_id"), F.col("follower_id")]
    starts = _table(spark, tables_dir, "follows").select(*pair, F.col("followed_at").alias("at"), F.lit(1).alias("change"))
    ends = _table(spark, tables_dir, "unfollows").select(*pair, F.col("unfollowed_at").alias("at"), F.lit(-1).alias("change"))
    events = starts.unionByName(ends).where("followee_id <> follower_id")
    in_time = Window.partitionBy("followee_id", "follower_id").orderBy(F.col("at").asc_nulls_first(), F.col("change").desc())
    real = events.withColumn("_before", F.lag("change", 1, -1).over(in_time)).where("change <> _before")
    months = real.groupBy("followee_id", F.trunc("at", "month").alias("month")).agg(
        F.count_if(F.col("change") == 1).alias("gained"), F.count_if(F.col("change") == -1).alias("lost")
    )
    so_far = Window.partitionBy("followee_id").orderBy(F.col("month").asc_nulls_first())
    held = months.withColumn("followers", F.sum(F.col("gained") - F.col("lost")).over(so_far))
    return held.where(F.col("month").isNotNull())


# DuckDB reference statements.
FOLLOWER_HISTORY_SQL = """
WITH e AS (
  SELECT followee_id, follower_id, followed_at AS t, 1 AS change FROM follows
  UNION ALL SELECT followee_id, follower_id, unfollowed_at, -1 FROM unfollows
),
r AS (
  SELECT * FROM (
    SELECT *, lag(change, 1, -1) OVER (PARTITION BY followee_id, follower_id ORDER BY t NULLS FIRST, change DESC) AS before
    FROM e WHERE followee_id <> follower_id
  ) WHERE change <> before
),
m AS (
  SELECT followee_id, CAST(date_trunc('month', t) AS DATE) AS month, count(*) FILTER (WHERE change = 1) AS gained,
    count(*) FILTER (WHERE change = -1) AS lost FROM r WHERE t IS NOT NULL GROUP BY 1, 2
)
SELECT m.*, (SELECT sum(change) FROM r WHERE r.followee_id = m.followee_id
             AND (t IS NULL OR date_trunc('month', t) <= m.month)) AS followers FROM m
"""

EDGES_SQL = "SELECT DISTINCT follower_id, followee_id FROM follows WHERE follower_id <> followee_id"

TIMED_EDGES_SQL = """
SELECT follower_id, followee_id, max(followed_at) AS followed_at FROM follows
WHERE follower_id <> followee_id GROUP BY 1, 2
"""

SEEDS_SQL = f"SELECT DISTINCT keyword, author_id AS seed_id FROM ({SELECT_TOPIC_TWEETS_SQL}) WHERE author_id IS NOT NULL"

_POSTS_BY_ID_SQL = """
SELECT id, max(try_cast("date" AS TIMESTAMPTZ)) AS posted_at, max("user".id) AS author_id FROM posts GROUP BY id
"""

RELATIONS_SQL = f"""
WITH s AS ({SEEDS_SQL}), e AS ({TIMED_EDGES_SQL})
SELECT s.keyword, s.seed_id, 'followers' AS relation, e.follower_id AS related_id, e.followed_at AS t
FROM s JOIN e ON e.followee_id = s.seed_id WHERE e.follower_id IN (SELECT id FROM accounts)
UNION ALL
SELECT s.keyword, s.seed_id, 'following', e.followee_id, e.followed_at
FROM s JOIN e ON e.follower_id = s.seed_id WHERE e.followee_id IN (SELECT id FROM accounts)
UNION ALL
SELECT s.keyword, s.seed_id, 'timeline', p.id, p.posted_at
FROM s JOIN ({_POSTS_BY_ID_SQL}) p ON p.author_id = s.seed_id
"""


def expand_authors_sql(cap: int = DEFAULT_CAP) -> str:
    return f"""
SELECT keyword, seed_id, relation, related_id FROM (
  SELECT *, row_number() OVER (PARTITION BY keyword, seed_id, relation
                               ORDER BY t DESC NULLS LAST, related_id DESC) AS rn
  FROM ({RELATIONS_SQL})
) WHERE rn <= {cap}
"""


EXPAND_AUTHORS_SQL = expand_authors_sql()

SEED_NEIGHBOURHOOD_SIZES_SQL = f"""
WITH s AS ({SEEDS_SQL}),
r AS (SELECT keyword, seed_id, relation, count(*) AS n FROM ({RELATIONS_SQL}) GROUP BY 1, 2, 3),
w AS (
  SELECT s.keyword, s.seed_id,
    coalesce(max(n) FILTER (WHERE relation = 'followers'), 0) AS followers,
    coalesce(max(n) FILTER (WHERE relation = 'following'), 0) AS following,
    coalesce(max(n) FILTER (WHERE relation = 'timeline'), 0) AS timeline
  FROM s LEFT JOIN r ON r.keyword = s.keyword AND r.seed_id = s.seed_id GROUP BY 1, 2
)
SELECT *, greatest(followers, following, timeline) > {DEFAULT_CAP} AS capped FROM w
"""

FOLLOWER_OVERLAP_BY_TOPIC_SQL = f"""
WITH a AS (
  SELECT DISTINCT s.keyword, e.follower_id FROM ({SEEDS_SQL}) s JOIN ({EDGES_SQL}) e ON e.followee_id = s.seed_id
),
n AS (SELECT keyword, count(*) AS n FROM a GROUP BY keyword),
sh AS (
  SELECT x.keyword AS keyword_a, y.keyword AS keyword_b, count(*) AS shared
  FROM a x JOIN a y ON x.follower_id = y.follower_id AND x.keyword < y.keyword GROUP BY 1, 2
)
SELECT keyword_a, keyword_b, shared, shared / (na.n + nb.n - shared) AS jaccard
FROM sh JOIN n na ON na.keyword = keyword_a JOIN n nb ON nb.keyword = keyword_b
"""

TWO_HOP_FOLLOWING_SQL = f"""
WITH s AS (SELECT DISTINCT seed_id FROM ({SEEDS_SQL})), e AS ({EDGES_SQL}),
h1 AS (SELECT DISTINCT followee_id AS account_id FROM e WHERE follower_id IN (SELECT seed_id FROM s)),
h2 AS (SELECT DISTINCT followee_id AS account_id FROM e WHERE follower_id IN (SELECT account_id FROM h1)),
r AS (SELECT account_id, 1 AS hops FROM h1 UNION ALL SELECT account_id, 2 FROM h2)
SELECT account_id, CAST(min(hops) AS INTEGER) AS hops FROM r
WHERE account_id NOT IN (SELECT seed_id FROM s) GROUP BY account_id
"""

MUTUAL_FOLLOWS_SQL = f"""
WITH e AS ({EDGES_SQL})
SELECT a.follower_id AS account_a, a.followee_id AS account_b
FROM e a JOIN e b ON a.follower_id = b.followee_id AND a.followee_id = b.follower_id
WHERE a.follower_id < a.followee_id
"""

IN_DEGREE_HISTOGRAM_SQL = f"""
SELECT CAST(floor(log2(d)) AS INTEGER) AS bucket, count(*) AS accounts, min(d) AS min_degree, max(d) AS max_degree
FROM (SELECT followee_id, count(*) AS d FROM ({EDGES_SQL}) GROUP BY 1) GROUP BY 1
"""

OBSERVED_VS_CLAIMED_FOLLOWERS_SQL = f"""
SELECT a.id, a.followersCount AS claimed, coalesce(d.n, 0) AS observed,
  CASE WHEN a.followersCount <> 0 THEN coalesce(d.n, 0) / a.followersCount END AS coverage
FROM accounts a LEFT JOIN (SELECT followee_id, count(*) AS n FROM ({EDGES_SQL}) GROUP BY 1) d
ON d.followee_id = a.id
"""
