"""Streaming jobs that incrementally update tables as new raw files arrive.

Every job takes a ``location`` for its tables and checkpoints. Rerunning with the same location processes only new
files. Late-arriving rows are never dropped, and results do not depend on how rows are batched or ordered.
"""
