"""Structured Streaming jobs whose results are exactly-once part tables (see ``parts``)."""
