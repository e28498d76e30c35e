"""Structured Streaming jobs: the dump-file relay, its consumers, and incremental features."""
