"""Structured Streaming jobs that update tables incrementally as files arrive.

Each run processes the available input and exits; the next resumes from the checkpoint. Reviews
can arrive months late, so no job uses a watermark or drops late data. State that grows with the
number of reviews is stored in Parquet tables rather than on the executors.
"""
