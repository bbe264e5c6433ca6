"""Continuous and restartable jobs: streamed ingest and scoring, hourly counts, key-wise
upserts into a persistent score table, and file-by-file resumable scoring."""
