"""Structured Streaming jobs: load result files, telemetry and bus messages as they arrive.

Every job writes each micro-batch into its own ``batch_id`` partition with
dynamic partition overwrite, so a batch replayed after a failure replaces
its own output instead of adding rows twice.  Progress lives in the query's
checkpoint folder, so a stopped job resumes where it left off.
"""
