"""Structured Streaming jobs: metric rollup, live run status, current-table ingest, refresh.

Every stream keeps its offsets and state in a checkpoint under the shared
folder, and writes output keyed by micro-batch id, so a replayed batch
overwrites its own output instead of adding to it.
"""
