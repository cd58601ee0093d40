"""Structured Streaming consumers of the live feeds.

Every consumer reads with a checkpoint, so a restart resumes where the last
committed micro-batch ended. Writes inside ``foreachBatch`` are keyed by the
batch id (dynamic partition overwrite, or a state version per batch), so a
replayed batch rewrites exactly what it wrote before.
"""
