"""Structured Streaming forms of the incremental jobs.

Every stream keeps its progress in a checkpoint folder and writes its output
so that a replayed micro-batch rewrites, never duplicates, what it wrote
before: either a partition named by the batch id (overwritten on replay) or
an append that first removes rows already stored.
"""
