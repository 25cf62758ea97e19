"""Structured Streaming jobs over the message queue and the landing area.

Every stream keeps a checkpoint, so a restart resumes where it stopped and a
replayed micro-batch overwrites its own output (keyed by ``batch_id``)
instead of adding to it.
"""
