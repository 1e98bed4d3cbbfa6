"""Structured Streaming versions of the loads and of the running metrics.

Sources are file streams over a folder of input files.  Sinks are written in
``foreachBatch`` into a ``_batch`` partition per micro-batch with dynamic
partition overwrite: a batch replayed after a stop replaces its own earlier
output, so with the query's checkpoint every input row counts exactly once.
"""
