"""Structured Streaming jobs that incrementally update tables as polls and versions arrive.

Each job reads Parquet files from an inbox using its input schema (`INPUT` or `INPUT_SCHEMA`), and stores
its checkpoint and tables in a dedicated folder. Poll rows may be duplicated. A version must be delivered
exactly once, as `jobs.feed` does, but may later be retracted and redelivered with an earlier timestamp.
Late data is always accepted, so there are no watermarks. Table writes are versioned by batch ID and
computed from the state before that batch, so replays are idempotent.
"""
