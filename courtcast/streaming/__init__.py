"""Structured Streaming jobs over landed feed folders.

Each job reads new Parquet files of a landing folder, processes every
micro-batch with ``foreachBatch`` into the same tables the batch loads write,
and keeps its progress in a checkpoint folder. Batch writes are keyed
appends (or overwrite a folder named after the batch id), so replaying a
batch after a crash adds nothing.
"""
