"""Structured Streaming jobs: arriving files and messages processed once across restarts.

Every job runs the batch operators of ``tallyloom.plans`` inside a
``foreachBatch`` sink.  Writes are keyed by the micro-batch id, so a batch
replayed after a failure overwrites its own output instead of adding rows,
and the checkpoint records which input has been consumed.
"""
