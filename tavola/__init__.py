"""tavola: order, loyalty and delivery analytics as Spark DataFrame jobs.

The library turns raw restaurant-loyalty and pizza-delivery feeds into typed,
cleaned tables and computes the business answers on them (spend, favourite
dishes, loyalty points, order volumes, courier performance, ingredient usage,
revenue and ratings).  Every function builds a lazy Spark plan from built-in
expressions, so the same code runs on a laptop and on a cluster.

Packages:
    sources    reading feeds with declared schemas, text rows, table storage
    functions  column expressions for the feeds' dirty text and calendars
    operators  reusable relational patterns (top ties, first-by, list lookups)
    plans      the queries themselves, grouped by business area
    streaming  Structured Streaming versions of the ingest and running totals
"""

__version__ = "0.1.0"
