"""Structured Streaming forms of the jobs, restartable from checkpoints.

Every job keeps its checkpoints and outputs in a folder of its own under
the session's ``spark.checkpoint.dir``; see ``runner``.
"""
