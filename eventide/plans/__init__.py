"""Named jobs. Each exposes ``DataFrame`` transforms and a ``(spark, base_dir)`` entry.

The entry reads the landed tables from ``base_dir``; the transforms take
DataFrames, so the same logic runs over any source, including streams.
"""
