"""Structured Streaming jobs: scoring requests, reply checks, keyed upserts and running counts.

Every job reads its input with a declared schema, keeps its progress in a
checkpoint folder, and writes each micro-batch to a folder named after the
batch id with overwrite semantics, so a replayed batch after a restart
rewrites the same folder instead of adding rows.
"""
