"""Structured Streaming jobs over the crash feeds.

A stream source is a folder of Parquet files that arrive over time (in
arrival order). Each job keeps its progress in a checkpoint folder and writes
its results with ``foreachBatch`` into a batch log, one sub-folder per
micro-batch id. A micro-batch re-run after a failure writes a new attempt and
readers take one finished attempt per batch, so results count exactly once;
a restart resumes from the checkpoint.
"""
