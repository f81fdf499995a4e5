"""kervan: Spark-native jobs that move marketplace data into analytical tables.

Three families of jobs share the library:

* change replication: decode change-capture records, quarantine the unusable ones,
  fold each key's changes into one net action and apply them to a keyed replica;
* document flattening: turn nested documents into typed relational rows;
* windowed export: price a JSON offer feed, assign event-time windows, drop late
  rows by watermark and write distinct rows per window.

Everything is expressed with DataFrame / SQL / Structured Streaming primitives.
"""

__version__ = "0.1.0"
