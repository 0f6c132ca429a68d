"""marquee: the tables behind a ticket-service analytics dashboard, built on Spark.

The library reads the raw records of an online ticket service (site visits, ticket orders, a
show catalogue change feed, ad spend and small dimensions), cleans them and computes every panel
of the dashboard: audience, retention, cohorts, marketing, sales, catalogue and data health.

Layout:

* ``sources``   - declared schemas and table readers.
* ``functions`` - column-level helpers (normalising text, calendars, currency conversion).
* ``operators`` - generic dashboard operators (lookups, slices, measures, breakdowns, time
  series, period change, top-n, subtotals, cross-tabs, histograms, de-duplication).
* ``plans``     - the dashboard queries, one function per panel table.
* ``jobs``      - batch jobs that write tables: ingestion with quarantine, catalogue merge,
  incremental loads, daily refresh and the snapshot export.
* ``streaming`` - Structured Streaming jobs over the same raw records.
"""

__version__ = "0.1.0"
