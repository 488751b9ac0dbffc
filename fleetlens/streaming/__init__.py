"""Structured Streaming versions of the continuous jobs.

Every job reads files with a declared schema, keeps its progress in a
checkpoint folder and writes through an exactly-once sink, so a stopped
query restarted on the same checkpoint neither loses nor repeats output.
Event times are zone-less; for watermarks they are carried as a
``timestamp`` whose epoch value equals the wall-clock value read as UTC,
which keeps windows aligned to the zone-less clock in any session time zone.
"""
