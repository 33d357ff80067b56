"""Structured Streaming versions of the incremental jobs.

Each job reads a directory of Parquet files as a stream (files arriving over
time, in arrival order) and survives stops and restarts through its
checkpoint. Outputs are either Spark's exactly-once file sink or per-batch
folders written by ``foreachBatch``, one per attempt and marked when complete;
readers take one marked attempt of every batch the checkpoint has committed.
Nothing is overwritten or removed.
"""
