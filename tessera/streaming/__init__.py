"""Structured Streaming jobs that keep results current while landing lines keep arriving.

Every job reads a landing folder as a file stream (new files are new deliveries), keeps its
running state in Spark's state store under a checkpoint location, and writes each micro-batch's
changed rows to an upsert log (``batch=<id>`` folders). A batch folder is overwritten when a
batch is replayed after a restart, so results are exactly once. Readers see the newest row per
key (:func:`tessera.streaming.upsert.read_current`).
"""
