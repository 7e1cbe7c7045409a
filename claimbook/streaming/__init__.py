"""Incremental jobs built on Structured Streaming.

Each job processes the files that have arrived since its last run with the same output directory,
then stops and returns the table it maintains. Filings arrive months late, so no job uses a
watermark: results are independent of arrival order, batch size and restarts.
"""
