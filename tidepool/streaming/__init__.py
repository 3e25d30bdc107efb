"""Structured Streaming forms of the feed jobs.

Every job reads a landing folder with an explicit schema, keeps its progress
and state in a checkpoint folder, and writes through an exactly-once sink, so
it can be stopped after any micro-batch and restarted without losing or
repeating output.
"""
