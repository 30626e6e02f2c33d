"""Structured Streaming jobs: the ingest, command, sampling, alert and
publishing steps run continuously over the landed logs.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch idempotently (a replayed batch overwrites its own output), so a
stop and restart neither loses nor repeats rows.
"""
