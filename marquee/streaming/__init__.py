"""Structured Streaming jobs over landed pages and detail responses.

Each job reads its landing folder as a file stream and does its work in
``foreachBatch``. Every write of a micro-batch is keyed by the batch id and
replaces that batch's own output, so a batch replayed after a failure
overwrites what it wrote before and a restart from the checkpoint never counts
or appends anything twice.
"""
