"""Structured Streaming versions of the incremental jobs.

Every streaming job keeps its running totals in Spark's state store under a
checkpoint folder and writes what each micro-batch changed (``views``). A
restarted query resumes from its checkpoint, and a replayed micro-batch writes
the same totals again, so nothing is lost or counted twice.
"""
