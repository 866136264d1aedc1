"""Structured Streaming jobs.

Each job processes the available input, writes its results under ``output_dir`` and returns the
output table. Rerunning it with the same directories resumes from its checkpoint. Use
``StreamSettings`` to run it as a long-running service or to read from a broker.
"""
