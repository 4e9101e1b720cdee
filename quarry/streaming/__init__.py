"""Structured Streaming versions of the reports.

Every job reads its table as a stream of files, keeps its progress and
state in a checkpoint under the shared folder, and writes through a sink
that makes a replayed micro-batch harmless: file sinks (exactly-once by
their commit log) for appended rows, and whole-result overwrites for
aggregates. A job stopped at any point and started again resumes where it
left off.
"""
