"""Structured Streaming jobs: arriving order lines, upload files and campaign changes.

Each job checkpoints its progress, writes idempotently (a replayed micro-batch
replaces or is absorbed by what it wrote before, nothing is deleted) and keeps
its result readable between micro-batches.
"""
