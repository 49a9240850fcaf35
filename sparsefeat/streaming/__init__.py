"""Structured Streaming jobs: ingestion, hashing, counting and scoring of arriving data.

Every job reads a landing folder as a file stream, removes repeated
deliveries with streaming de-duplication on the record key (state kept in the
checkpoint, no watermark, so a record is never dropped for arriving late) and
writes each micro-batch with an idempotent sink keyed by the batch id.  A job
stopped at any point resumes from its checkpoint without losing or repeating a
record.
"""
