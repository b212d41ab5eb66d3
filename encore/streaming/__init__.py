"""Structured Streaming jobs over landed topic records and listen messages.

Every job takes its source folder, output locations and checkpoint location as
arguments and returns the started query (or queries).  Sources are file
streams with declared schemas; a Kafka source projected to the same columns
works unchanged (see :func:`encore.sources.tables.stream_topic`).
"""
