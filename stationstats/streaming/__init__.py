"""Structured Streaming jobs over arriving fetches and feed files.

Each job reads a folder of arriving Parquet files as a stream (one micro-batch per
``max_files`` files, in arrival order), merges every micro-batch into tables with
``foreachBatch``, and keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off.  Merges are idempotent: a micro-batch replayed after a
failure leaves the tables as one application would.
"""
