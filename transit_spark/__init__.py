"""Transit-schedule analytics on Spark.

The package loads GTFS feed archives into a versioned raw history, conforms the
newest batch of every feed into typed tables, summarises lines and stations,
expands headway-based service into stop-level departures and answers
next-departure boards for one station or a whole table of requests, in batch or
with Structured Streaming. Every relation carries ``_category`` (the feed), and
it is part of every join and grouping key, so any number of feeds can be
processed in one run without mixing.
"""

from transit_spark.feed import Feed

__all__ = ["Feed"]
