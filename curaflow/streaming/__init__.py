"""Structured Streaming drivers for the batch jobs (file sources, ``foreachBatch``)."""
