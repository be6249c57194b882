"""Streaming jobs that update tables incrementally as new files arrive.

Each call processes the files that have arrived since the last call with the same `output_dir`, then
stops and returns the current table. Readings can arrive months late, so there are no watermarks and
late data is never dropped.
"""
