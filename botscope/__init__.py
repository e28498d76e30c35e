"""Spark-native analytics for social-media accounts and bot detection.

The package turns collected posts, fetched profiles, follow edges and labelled
account sets into feature tables, trains and applies a random-forest bot
classifier, and relays newly landed post files as keyed message streams.
Everything is expressed with DataFrames, Spark ML and Structured Streaming.
"""

__version__ = "0.1.0"
