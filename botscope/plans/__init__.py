"""End-to-end jobs and reports.

Every public function here takes a Spark session and the folder holding the
input tables (``<folder>/<table>.parquet``) and returns a DataFrame, so each can
be run as a job, scheduled, or inspected with ``explain``.
"""
