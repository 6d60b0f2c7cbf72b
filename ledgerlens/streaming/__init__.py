"""Structured Streaming jobs: extracts read as streams of files, kept current.

Each job reads one or more folders of Parquet files as streams, keeps its
progress (and any state) in a checkpoint folder, and writes results so that
a stopped job, restarted on the same checkpoint, neither loses nor repeats
input.  Runs use the available-now trigger: everything present is processed
in bounded micro-batches and the query stops, ready to resume when new files
arrive.
"""
