"""Structured Streaming jobs over delivered holdings lines.

Lines arrive as Parquet files of (file_name, line_no, line, arrived_at) in a
landing folder.  Each job is a ``foreachBatch`` pipeline: every table it
writes is partitioned by the micro-batch id (or by snapshot date) and written
with dynamic partition overwrite, so a batch replayed after a restart
replaces its own earlier output instead of adding to it, and the checkpoint
records which batches are done.
"""
