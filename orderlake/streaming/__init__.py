"""Structured Streaming jobs over the change topic and the scoring requests.

Every job reads a stream from its earliest record, keeps a checkpoint so a
restart neither loses nor repeats input, and writes to a table whose final
contents do not depend on micro-batch boundaries.
"""
