"""Event-time analytics for news-site streams on Apache Spark.

The library counts page views in tumbling and hopping event-time windows,
keeps per-group top-N leaderboards, audits and drops late records in
message-log arrival order, and converts raw keyed message records (Avro page
views, binary ticks, tagged text events, windowed leaderboard records) to and
from typed tables. Every transform is a ``DataFrame -> DataFrame`` function
built from Spark SQL expressions, so the same code runs on a laptop and on a
cluster; the streaming jobs wrap the same transforms in Structured Streaming.

Layout:

* ``functions``  column expressions (time buckets, byte codecs, rendering)
* ``sources``    readers and writers of tables and raw record folders
* ``operators``  reusable transforms (dedup, arrival order, windows, ranking,
  changelog compaction, sketches, Avro decoding)
* ``plans``      the named batch jobs built from the operators
* ``streaming``  Structured Streaming jobs with exactly-once state
"""

__version__ = "0.1.0"
