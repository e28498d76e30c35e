"""Account features: four input adapters and one feature function.

Each adapter maps its layout onto the canonical observation (id, names, the two
instants, five counts and three flags).  ``account_features`` then derives the
22 feature columns once for every layout, so the arithmetic cannot drift.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botscope.functions.text import cell_count, cell_present, digit_count, text_length
from botscope.functions.times import (
    age_hours,
    follower_ratio,
    growth_rate,
    parse_api_time,
    parse_csv_time,
    parse_iso_time,
    parse_zoneless_time,
)
from botscope.schemas import FEATURE_COLUMNS, OBSERVATION_COLUMNS


def _observation(
    id: Column,
    screen_name: Column,
    name: Column,
    description: Column,
    created_at: Column,
    observed_at: Column,
    counts: Sequence[Column],
    flags: Sequence[Column],
) -> list[Column]:
    cols = [id, screen_name, name, description, created_at, observed_at, *counts, *flags]
    return [c.alias(n) for c, n in zip(cols, OBSERVATION_COLUMNS)]


def from_collected_posts(posts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Observations from collected posts: the embedded author as seen at post time.

    The two profile flags are proxies here: no avatar URL means a default
    profile, and a banner URL means a background image.  Labelled sets carry the
    real fields, so the two flags can differ in meaning between training and
    scoring.
    """
    u = posts["user"]
    return posts.select(
        *_observation(
            u.id_str,
            u.username,
            u.displayname,
            u.rawDescription,
            parse_iso_time(u.created),
            parse_iso_time(F.col("date")),
            [u.statusesCount, u.followersCount, u.friendsCount, u.favouritesCount, u.listedCount],
            [u.profileImageUrl.isNull(), u.profileBannerUrl.isNotNull(), u.verified],
        ),
        *keep,
    )


def from_fetched_profiles(accounts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Observations from fetched profiles, observed at their fetch time."""
    return accounts.select(
        *_observation(
            F.col("id_str"),
            F.col("username"),
            F.col("displayname"),
            F.col("rawDescription"),
            parse_iso_time(F.col("created")),
            F.col("fetched_at"),
            [F.col(c) for c in ("statusesCount", "followersCount", "friendsCount", "favouritesCount", "listedCount")],
            [F.col("profileImageUrl").isNull(), F.col("profileBannerUrl").isNotNull(), F.col("verified")],
        ),
        *keep,
    )


def _trimmed(c: str) -> Column:
    return F.trim(F.col(c))


def from_csv_accounts(users: DataFrame, posts: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Observations from CSV account sets, every cell read as text and trimmed.

    Without ``posts`` an account is created at ``timestamp`` and observed at
    ``crawled_at``.  With ``posts`` (inner join of post ``user_id`` to account
    ``id``) there is one observation per post: created at the account's
    ``created_at`` and observed at the post's ``created_at``; accounts without
    posts vanish.  Counts are integers (a '.0' suffix allowed, anything else is
    NULL); a flag is true whenever its cell is present, so '0' counts as true.
    """
    counts = [cell_count(c) for c in ("statuses_count", "followers_count", "friends_count", "favourites_count", "listed_count")]
    flags = [cell_present(c) for c in ("default_profile", "profile_use_background_image", "verified")]
    if posts is None:
        return users.select(
            *_observation(
                _trimmed("id"),
                _trimmed("screen_name"),
                _trimmed("name"),
                _trimmed("description"),
                parse_csv_time(F.col("timestamp")),
                parse_csv_time(F.col("crawled_at")),
                counts,
                flags,
            ),
            *keep,
        )
    same_set = "dataset" in posts.columns and "dataset" in users.columns
    p = posts.select(
        F.trim(F.col("user_id")).alias("_post_user_id"),
        F.col("created_at").alias("_post_created_at"),
        *([F.col("dataset").alias("_post_dataset")] if same_set else []),
    )
    on = F.trim(users["id"]) == p["_post_user_id"]
    if same_set:
        # An account's posts are the posts of the same labelled set.
        on = on & (users["dataset"] == p["_post_dataset"])
    joined = users.join(p, on, "inner")
    return joined.select(
        *_observation(
            _trimmed("id"),
            _trimmed("screen_name"),
            _trimmed("name"),
            _trimmed("description"),
            parse_api_time(F.col("created_at")),
            parse_api_time(F.col("_post_created_at")),
            counts,
            flags,
        ),
        *keep,
    )


def from_flat_profiles(profiles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Observations from flat profile probes: zoneless times read in UTC, flags as given."""
    return profiles.select(
        *_observation(
            F.col("user_id").cast("string"),
            F.col("screen_name"),
            F.col("name"),
            F.col("description"),
            parse_zoneless_time(F.col("user_created_at")),
            parse_zoneless_time(F.col("probe_timestamp")),
            [F.col(c) for c in ("statuses_count", "followers_count", "friends_count", "favourites_count", "listed_count")],
            [F.col(c) for c in ("default_profile", "profile_use_background_image", "verified")],
        ),
        *keep,
    )


def from_nested_profiles(profiles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Observations from posts with a nested snake_case author, observed at post time."""
    u = profiles["user"]
    return profiles.select(
        *_observation(
            u.id_str,
            u.screen_name,
            u["name"],
            u.description,
            parse_api_time(u.created_at),
            parse_api_time(F.col("created_at")),
            [u.statuses_count, u.followers_count, u.friends_count, u.favourites_count, u.listed_count],
            [u.default_profile, u.profile_use_background_image, u.verified],
        ),
        *keep,
    )


def account_features(observations: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 22 feature columns of each observation, plus the ``keep`` columns.

    Age is rounded to float32 before the rates divide by it; an age of 0 gives
    NULL rates, and negative ages give negative rates.  Handle features stay
    NULL for a NULL handle, while name and description features fall back to 0.
    """
    aged = observations.withColumn("user_age", age_hours("observed_at", "created_at"))
    derived = {
        "tweet_freq": growth_rate("statuses_count", "user_age"),
        "followers_growth_rate": growth_rate("followers_count", "user_age"),
        "friends_growth_rate": growth_rate("friends_count", "user_age"),
        "favourites_growth_rate": growth_rate("favourites_count", "user_age"),
        "listed_growth_rate": growth_rate("listed_count", "user_age"),
        "followers_friends_ratio": follower_ratio("followers_count", "friends_count"),
        "screen_name_length": text_length("screen_name", null_as_zero=False),
        "num_digits_in_screen_name": digit_count("screen_name", null_as_zero=False),
        "name_length": text_length("name", null_as_zero=True),
        "num_digits_in_name": digit_count("name", null_as_zero=True),
        "description_length": text_length("description", null_as_zero=True),
    }
    cols = [derived[c].alias(c) if c in derived else F.col(c) for c in FEATURE_COLUMNS]
    return aged.select(*cols, *keep)


def filter_known_age(features: DataFrame) -> DataFrame:
    """Drop observations whose age is unknown; zero and negative ages stay."""
    return features.where(F.col("user_age").isNotNull())


def distinct_observations(features: DataFrame) -> DataFrame:
    """One row per distinct 22-column observation (a partial, then final, aggregate)."""
    return features.select(*FEATURE_COLUMNS).distinct()


def collected_features(posts: DataFrame) -> DataFrame:
    """Feature table of collected posts: adapt, featurise, drop unknown ages, deduplicate."""
    return distinct_observations(filter_known_age(account_features(from_collected_posts(posts))))
