"""Structured Streaming jobs.

Each job stores its tables and checkpoint in one output directory. When restarted on that directory,
it resumes without losing or duplicating rows. By default a job processes the available data and
stops; pass ``every="1 minute"`` to keep it running.

Duplicates and verdicts can arrive arbitrarily late, so no job sets a watermark: state holds a few
bytes for every id ever seen. Use the RocksDB state store on a cluster, as ``get_session`` does.
"""
