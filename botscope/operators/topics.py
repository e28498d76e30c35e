"""Keyword selection over collected posts: tags, engagement, caps and per-keyword reports.

A post matches a catalogue keyword when one of its hashtags or cashtags equals
the lower-cased keyword.  Tags are compared with the catalogue where a row is read, so
rows of other posts do not travel; rows sharing a post id are merged (a post that
sits in two dump files, or in a file that landed twice, is one post).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botscope.functions.tags import post_tags
from botscope.functions.times import parse_iso_time
from botscope.session import written

# Search conditions of the collector: posts since this UTC day, in this
# language, with at least this many replies, likes and retweets each.
ENGAGED_SINCE = "2023-01-01 00:00:00"
ENGAGED_LANG = "en"
MIN_REPLIES = 5
MIN_LIKES = 5
MIN_RETWEETS = 5

# Rows kept per keyword (posts) and per seed and relation (neighbourhoods).
DEFAULT_CAP = 50_000

# Relative standard deviation of an estimated number of posts, and the part of a
# threshold that is asked for because of it: five deviations either way stay within a tenth.
POST_COUNT_ERROR = 0.01
HEAVY_MARGIN = 0.95

# Buckets used to spread one hot group over many tasks in two-stage top-n.
TOP_N_SALT_BUCKETS = 32


def catalogue_keywords(keywords: DataFrame) -> DataFrame:
    """Distinct lower-cased, non-NULL keyword names as ``keyword``."""
    return keywords.where(F.col("name").isNotNull()).select(F.lower("name").alias("keyword")).distinct()


def one_row_per(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the rows sharing a key into one, field by field.

    Copies of a post are the same post, but a copy may miss a field (a NULL
    time, language or author).  Each field takes the value present among the
    copies (the largest, should copies ever disagree), so the merge is
    repeatable and Spark aggregates partially on each map task first.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in rest])


def report_fields() -> dict[str, Column]:
    """The post fields keyword reports use: parsed time, author id, language and counts."""
    return {
        "posted_at": parse_iso_time(F.col("date")),
        "author_id": F.col("user.id"),
        "lang": F.col("lang"),
        "reply_count": F.col("replyCount"),
        "like_count": F.col("likeCount"),
        "retweet_count": F.col("retweetCount"),
    }


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per post id with the fields of :func:`report_fields`, without the text."""
    return one_row_per(posts.select("id", *[c.alias(n) for n, c in report_fields().items()]), ["id"])


def engaged(posted_at: Column | str = "posted_at") -> Column:
    """The collector's search conditions on a row of :func:`report_fields`."""
    t = F.col(posted_at) if isinstance(posted_at, str) else posted_at
    return (
        (t >= F.lit(ENGAGED_SINCE).cast("timestamp"))
        & (F.col("lang") == F.lit(ENGAGED_LANG))
        & (F.col("reply_count") >= MIN_REPLIES)
        & (F.col("like_count") >= MIN_LIKES)
        & (F.col("retweet_count") >= MIN_RETWEETS)
    )


def keyword_rows(posts: DataFrame, keywords: DataFrame, fields: dict[str, Column] | None = None) -> DataFrame:
    """(keyword, id, fields...) for every post row and catalogue keyword among its tags, copies not merged.

    The catalogue file is small, so Spark broadcasts it by its measured size and
    the join runs where the posts are read.
    """
    fields = report_fields() if fields is None else fields
    tagged = posts.select("id", *[c.alias(n) for n, c in fields.items()], F.explode(post_tags("rawContent")).alias("keyword"))
    return tagged.join(catalogue_keywords(keywords), "keyword")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    n: int,
    salt_col: str,
    rank_col: str | None = None,
    buckets: int = TOP_N_SALT_BUCKETS,
) -> DataFrame:
    """Exact top ``n`` rows per group, in two stages so a hot group is not one task.

    Stage one ranks within (group, salt bucket), the bucket being a hash of
    ``salt_col``, and keeps each bucket's best ``n``; stage two ranks the at
    most ``buckets * n`` survivors of each group.  Any row in a group's top
    ``n`` is in its bucket's top ``n``, so the result is exact.  The order must
    be total (end it with a unique column) for the result to be repeatable.
    """
    bucket = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets))
    staged = df.withColumn("_bucket", bucket)
    first = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    survivors = staged.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= n).drop("_rn", "_bucket")
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    ranked = survivors.withColumn("_rn", F.row_number().over(final)).where(F.col("_rn") <= n)
    if rank_col:
        return ranked.withColumnRenamed("_rn", rank_col)
    return ranked.drop("_rn")


def newest_rows(rows: DataFrame, group_cols: Sequence[str], time_col: str, n: int) -> DataFrame:
    """The rows that can be among the ``n`` newest of their group, NULL times being the oldest.

    In groups of more than ``n`` rows, the minutes are counted first, and rows older than the
    minute that holds the ``n``-th newest are dropped where they are read.  So little more
    than ``n`` rows of a group are left to be ranked, however large it is.  ``rows`` is
    stored, as it is read several times.
    """
    rows = written(rows, "rows-to-cap")
    large = rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > n).drop("_rows")
    large = written(large, "large-groups")
    if large.isEmpty():
        return rows
    minute = F.coalesce(F.floor(F.unix_seconds(time_col) / 60), F.lit(-(1 << 62)))
    per_minute = rows.join(large, list(group_cols), "left_semi").groupBy(*group_cols, minute.alias("_minute")).count()
    newer = F.sum("count").over(Window.partitionBy(*group_cols).orderBy(F.col("_minute").desc())) - F.col("count")
    cut = per_minute.withColumn("_newer", newer).where(F.col("_newer") < n).groupBy(*group_cols).agg(F.min("_minute").alias("_cut"))
    kept = rows.join(written(cut, "oldest-minutes"), list(group_cols), "left")
    return kept.where(F.col("_cut").isNull() | (minute >= F.col("_cut"))).select(*rows.columns)


def copies_where(rows: DataFrame, hit: Column) -> DataFrame:
    """All rows of the post ids of which at least one copy satisfies ``hit``.

    Most copies of a post agree, so only ids whose copies differ in ``hit`` are looked
    up; all other rows are kept or dropped where they are read.
    """
    partly = rows.groupBy("id").agg(F.bool_or(hit).alias("some"), F.bool_and(hit).alias("all")).where("some AND NOT all")
    partly = written(partly.select("id", F.lit(True).alias("_partly")), "posts-with-unlike-copies")
    return rows.join(partly, "id", "left").where(hit | F.col("_partly")).drop("_partly")


def matched_posts(posts: DataFrame, keywords: DataFrame, fields: dict[str, Column] | None = None) -> DataFrame:
    """One row per (keyword, post) match, with ``fields`` (those of :func:`report_fields` by default) merged.

    A post matches a keyword if any of its copies carries it, and its fields are merged
    from all copies.
    """
    fields = report_fields() if fields is None else fields
    catalogue = catalogue_keywords(keywords).select(F.collect_set("keyword")).scalar()
    found = F.array_intersect(post_tags("rawContent"), catalogue)
    rows = posts.select("id", *[c.alias(n) for n, c in fields.items()], found.alias("keywords"))
    merged = copies_where(rows, F.size("keywords") > 0).groupBy("id").agg(
        F.flatten(F.collect_set("keywords")).alias("keywords"), *[F.max(n).alias(n) for n in fields]
    )
    return merged.select(F.explode(F.array_distinct("keywords")).alias("keyword"), "id", *fields)


def select_topic_posts(posts: DataFrame, keywords: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Engaged posts carrying a catalogue keyword, newest ``cap`` per keyword (ties: larger id)."""
    fields = report_fields() | {"rawContent": F.col("rawContent")}
    matched = matched_posts(posts, keywords, fields).where(engaged())
    newest = newest_rows(matched, ["keyword"], "posted_at", cap)
    kept = top_n_per_group(newest, ["keyword"], [F.col("posted_at").desc(), F.col("id").desc()], cap, salt_col="id")
    return kept.select(
        "keyword", "id", "posted_at", "author_id", "rawContent", "lang", "reply_count", "like_count", "retweet_count"
    )


def posts_per_keyword(selected: DataFrame, keywords: DataFrame) -> DataFrame:
    """Selected posts per catalogue keyword, keywords without any included as 0."""
    counts = selected.groupBy("keyword").agg(F.count(F.lit(1)).alias("posts"))
    return catalogue_keywords(keywords).join(counts, "keyword", "left").select(
        "keyword", F.coalesce("posts", F.lit(0).cast("bigint")).alias("posts")
    )


def keyword_pairs(matches: DataFrame, item_col: str) -> DataFrame:
    """Items per unordered pair of different keywords, via each item's keyword set.

    Items are first grouped by item into their sorted keyword set (bounded by
    the catalogue size), then counted per distinct set; pairs are expanded from
    each distinct set with its count, never from individual items.
    """
    sets = matches.groupBy(item_col).agg(F.array_sort(F.collect_set("keyword")).alias("kws"))
    per_set = sets.where(F.size("kws") >= 2).groupBy("kws").agg(F.count(F.lit(1)).alias("items"))
    idx = F.sequence(F.lit(0), F.size("kws") - 1)
    pairs = per_set.select(
        "items",
        F.explode(
            F.flatten(
                F.transform(
                    idx,
                    lambda i: F.transform(
                        F.filter(idx, lambda j: j > i),
                        lambda j: F.struct(F.element_at("kws", i + 1).alias("a"), F.element_at("kws", j + 1).alias("b")),
                    ),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy(F.col("p.a").alias("keyword_a"), F.col("p.b").alias("keyword_b")).agg(
        F.sum("items").cast("bigint").alias("items")
    )


def tag_uses(posts: DataFrame) -> DataFrame:
    """Distinct posts per tag over all collected posts ('#x' and '$x' are one tag)."""
    tags = posts.select("id", F.explode(post_tags("rawContent")).alias("tag")).distinct()
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("uses"))


def top_tags(posts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most used tags, ranked by uses then tag (code point order)."""
    uses = tag_uses(posts)
    # A global top-n: Spark keeps the best n per task before the single final merge.
    best = uses.orderBy(F.col("uses").desc(), F.col("tag").asc()).limit(n)
    w = Window.orderBy(F.col("uses").desc(), F.col("tag").asc())
    return best.select(F.row_number().over(w).alias("rank"), "tag", "uses")


def heavy_tags(posts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tags on at least ``min_share`` of distinct posts; one just below it may appear too.

    The number of posts is estimated, with a margin for its error.  Tags are first counted by
    rows, copies of posts included, where the posts are read.  That is never less than their
    number of posts, so only the few tags with enough rows have their posts counted by id.
    """
    n = posts.select(F.approx_count_distinct("id", POST_COUNT_ERROR)).scalar()
    enough = n * F.lit(min_share * HEAVY_MARGIN)
    tagged = posts.select("id", F.explode(post_tags("rawContent")).alias("tag"))
    rows = tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("rows"))
    heavy = written(rows.where(F.col("rows") >= enough).select("tag"), "tags-with-many-rows")
    uses = tagged.join(heavy, "tag").distinct().groupBy("tag").agg(F.count(F.lit(1)).alias("uses_estimate"))
    return uses.where(F.col("uses_estimate") >= enough)
