"""Structured Streaming jobs: incremental ingest of landed records, run-ledger
state and running delta counts.  Every job checkpoints its progress under the
cluster's shared checkpoint folder and writes each micro-batch idempotently
(a replayed batch overwrites its own output), so a restart after a stop
neither loses nor repeats rows."""
