"""Structured Streaming jobs.

Each job reads its table as a file stream and keeps a written result current.
Progress lives in a checkpoint folder, so a stopped job resumes where it left
off. Sinks are idempotent per micro-batch (keyed upserts by ``min``, or Spark's
exactly-once file sink), so a batch replayed after a failure neither loses nor
doubles rows.
"""
