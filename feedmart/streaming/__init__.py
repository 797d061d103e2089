"""Structured Streaming versions of the incremental jobs.

Streams read landed files in arrival order (``maxFilesPerTrigger`` bounds a micro-batch) and
are checkpointed, so a restarted query resumes at the first unprocessed file. Results go to
changelog folders named by batch id: a replayed batch rewrites its own folder, so nothing is
emitted twice, and the current state is the newest row per key.
"""
