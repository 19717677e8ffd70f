"""Structured Streaming versions of the load.

Each module has a function that takes streaming DataFrames and a warehouse, and returns a
`DataStreamWriter` that the caller starts with its own checkpoint and trigger. Every micro-batch
is idempotent, so a stream can be stopped and resumed at any point.

These streams must never drop late rows, which rules out watermarks. Without watermarks, Spark's
built-in deduplication and stream-stream joins would keep every change in the executors' state
stores indefinitely, so state that grows with the number of changes is stored in tables instead.
"""
