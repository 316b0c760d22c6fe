"""Structured Streaming jobs: ingest, hourly windows and payments.

Each stream reads its table folder as a file stream and hands every micro-batch to the
same code the batch jobs run (``foreachBatch``). A micro-batch writes under a commit
named after its batch id, so a micro-batch replayed after a failure rewrites its own
commit rather than appending twice; the checkpoint records which files were read.
"""
