"""Readers and writers at the edges of the jobs."""
from botscope.sources.labelled import read_account_csv, read_keywords, read_labels, read_profile_json
from botscope.sources.snapshots import read_snapshot, write_snapshot
from botscope.sources.tables import preview, read_table, register_views

__all__ = [
    "preview",
    "read_account_csv",
    "read_keywords",
    "read_labels",
    "read_profile_json",
    "read_snapshot",
    "read_table",
    "register_views",
    "write_snapshot",
]
