"""Structured Streaming jobs: continuous load, running aggregates and stateless scoring.

Every stream reads Parquet files as they arrive with a declared schema, keeps its
progress and state in a checkpoint, and writes each micro-batch through
``foreachBatch`` into a folder named by the batch id.  A batch replayed after a
failure finds its committed folder and skips it (an uncommitted attempt holds no
data files), so restarts neither lose nor double rows and nothing is deleted.
"""
