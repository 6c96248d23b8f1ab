"""Structured Streaming jobs: live views, settlement state, intake, relay, notifications.

Every job checkpoints to its own folder and writes through ``foreachBatch``
sinks keyed by the micro-batch id: a replayed batch overwrites its own
output, so a restart neither loses nor repeats a record.
"""
