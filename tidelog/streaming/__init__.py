"""Structured Streaming versions of the live dashboard views.

Each job reads the record log (or the feed messages) as a stream, keeps its
progress and state in a checkpoint folder, and writes to a sink folder. Running
a job again with the same checkpoint resumes where it stopped: file sinks are
exactly-once, aggregate results are replaced per micro-batch, and top-n
snapshots are written per batch id so a replayed batch rewrites the same data.
"""
