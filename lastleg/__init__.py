"""Last-mile delivery operations analytics on Spark.

The package turns the operational tables of a delivery business (orders and
their change log, outlets, zones, couriers, GPS pings, attendance, duty
sessions, delivery-code checks, calls, support tickets and e-commerce
shipments) into keyed, continuously refreshed views and reports.

Layout:

* ``sources``   - table readers (Parquet or JDBC) and incremental scans.
* ``functions`` - column expressions: code books, distances, time maths, rules.
* ``operators`` - reusable DataFrame operators: latest row per key,
  neighbour rows in a sequence, pivots, sessions, graph and clustering jobs.
* ``plans``     - the views and reports, one function per query.
* ``sinks``     - keyed upserts on Parquet, JSON documents, status records.
* ``streaming`` - Structured Streaming runners for the views.
"""

from datetime import datetime

#: The clock at which the bundled sample tables were cut.  Every view takes an
#: explicit ``as_of``; this is only the default used when none is given.
REFERENCE_CLOCK = datetime(2024, 1, 30, 18, 0, 0)

__all__ = ["REFERENCE_CLOCK"]
