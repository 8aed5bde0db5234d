"""dockflow: bike-share station and weather feeds as Spark DataFrame jobs.

The package decodes and validates landed GBFS station feeds and weather
responses, snaps weather readings to their nearest station, merges accepted
batches into versioned Parquet tables, publishes records as JSON messages and
reports how station utilization varies with the weather.

Layout:

* ``sources``   -- declared schemas, readers for landed and stored tables,
                   and the versioned table store.
* ``functions`` -- column expressions (JSON typing, geodesy, bands, clocks).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- jobs over a tables folder: analytics, ingest, services.
* ``streaming`` -- Structured Streaming forms of ingest, publish and thinning.
"""

__version__ = "0.1.0"
