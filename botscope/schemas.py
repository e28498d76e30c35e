"""Declared schemas and the fixed column orders of the feature table and model."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Author object embedded in each collected post (camelCase, as the service returns it).
POST_AUTHOR = StructType(
    [
        StructField("id", LongType()),
        StructField("id_str", StringType()),
        StructField("username", StringType()),
        StructField("displayname", StringType()),
        StructField("rawDescription", StringType()),
        StructField("created", StringType()),
        StructField("statusesCount", LongType()),
        StructField("followersCount", LongType()),
        StructField("friendsCount", LongType()),
        StructField("favouritesCount", LongType()),
        StructField("listedCount", LongType()),
        StructField("profileImageUrl", StringType()),
        StructField("profileBannerUrl", StringType()),
        StructField("verified", BooleanType()),
    ]
)

# One collected post as stored in a dump file: the fields jobs read, nothing more,
# so JSON scans stay narrow (nested JSON fields are not pruned by the reader).
POST = StructType(
    [
        StructField("id", LongType()),
        StructField("id_str", StringType()),
        StructField("url", StringType()),
        StructField("date", StringType()),
        StructField("rawContent", StringType()),
        StructField("lang", StringType()),
        StructField("replyCount", LongType()),
        StructField("retweetCount", LongType()),
        StructField("likeCount", LongType()),
        StructField("quoteCount", LongType()),
        StructField("user", POST_AUTHOR),
    ]
)

# A post row of the landed-dump table: the post plus where and when it landed.
LANDED_POST = StructType(
    POST.fields
    + [
        StructField("source_file", StringType()),
        StructField("file_pos", IntegerType()),
        StructField("landed_at", TimestampType()),
    ]
)

# A message of the relay topic, with the columns a Kafka consumer sees.
MESSAGE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Nested profile layout: a post time plus a snake_case author.
NESTED_PROFILE = StructType(
    [
        StructField("created_at", StringType()),
        StructField(
            "user",
            StructType(
                [
                    StructField("id_str", StringType()),
                    StructField("screen_name", StringType()),
                    StructField("name", StringType()),
                    StructField("description", StringType()),
                    StructField("created_at", StringType()),
                    StructField("statuses_count", LongType()),
                    StructField("followers_count", LongType()),
                    StructField("friends_count", LongType()),
                    StructField("favourites_count", LongType()),
                    StructField("listed_count", LongType()),
                    StructField("default_profile", BooleanType()),
                    StructField("profile_use_background_image", BooleanType()),
                    StructField("verified", BooleanType()),
                ]
            ),
        ),
    ]
)

# Flat profile layout: one probe of a profile with its probe time.
FLAT_PROFILE = StructType(
    [
        StructField("user_id", LongType()),
        StructField("screen_name", StringType()),
        StructField("name", StringType()),
        StructField("description", StringType()),
        StructField("probe_timestamp", StringType()),
        StructField("user_created_at", StringType()),
        StructField("statuses_count", LongType()),
        StructField("followers_count", LongType()),
        StructField("friends_count", LongType()),
        StructField("favourites_count", LongType()),
        StructField("listed_count", LongType()),
        StructField("default_profile", BooleanType()),
        StructField("profile_use_background_image", BooleanType()),
        StructField("verified", BooleanType()),
    ]
)

# Headerless label files: account id and label text.
LABELS = StructType([StructField("id", StringType()), StructField("label", StringType())])

# Keyword catalogue document: {"data": [{"name": ...}, ...]}.
KEYWORD_DOCUMENT = StructType(
    [StructField("data", ArrayType(StructType([StructField("name", StringType())])))]
)

# Canonical observation every input layout is adapted to before featurising.
OBSERVATION_COLUMNS = [
    "id",
    "screen_name",
    "name",
    "description",
    "created_at",
    "observed_at",
    "statuses_count",
    "followers_count",
    "friends_count",
    "favourites_count",
    "listed_count",
    "default_profile",
    "profile_use_background_image",
    "verified",
]

COUNT_COLUMNS = [
    "statuses_count",
    "followers_count",
    "friends_count",
    "favourites_count",
    "listed_count",
]

FLAG_COLUMNS = ["default_profile", "profile_use_background_image", "verified"]

RATE_COLUMNS = [
    "tweet_freq",
    "followers_growth_rate",
    "friends_growth_rate",
    "favourites_growth_rate",
    "listed_growth_rate",
]

TEXT_FEATURE_COLUMNS = [
    "screen_name_length",
    "num_digits_in_screen_name",
    "name_length",
    "num_digits_in_name",
    "description_length",
]

# The 22 columns of the feature table, in output order.
FEATURE_COLUMNS = (
    ["id", "screen_name", "user_age"]
    + COUNT_COLUMNS
    + FLAG_COLUMNS
    + RATE_COLUMNS
    + ["followers_friends_ratio"]
    + TEXT_FEATURE_COLUMNS
)

# The 19 model inputs in vector-slot order; user_age is stored but not a model input.
MODEL_FEATURES = COUNT_COLUMNS + FLAG_COLUMNS + RATE_COLUMNS + ["followers_friends_ratio"] + TEXT_FEATURE_COLUMNS

# Numeric feature columns summarised by distribution reports.
NUMERIC_FEATURES = ["user_age"] + COUNT_COLUMNS + RATE_COLUMNS + ["followers_friends_ratio"] + TEXT_FEATURE_COLUMNS
