"""terminus: a Spark warehouse for intercity passenger arrivals.

The package turns a raw feed of arrival lines (one row per line of a delivered
semicolon file, every field still text) into a star-schema warehouse of five
dimensions and a trip fact, keeps a daily statistics summary current, checks the
warehouse's declared constraints, and answers the analytical reports over it
(market share per terminal, busiest routes split into peak and off-peak, daily
series and more).

Layout:

* ``functions`` - column expressions: null tokens, strict time and number
  parsing, exact decimal rounding, time bands.
* ``sources`` - table schemas, readers and writers for the feed and the
  warehouse, CSV intake and JDBC export.
* ``operators`` - reusable DataFrame steps: trip de-duplication, size-checked
  dimension lookups, surrogate keys, keyed upserts, top-k ranking.
* ``plans`` - the reports and jobs, each a function of DataFrames or of a
  table folder.
* ``streaming`` - Structured Streaming versions of the load and of the
  running statistics.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
