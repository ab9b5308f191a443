"""marquee: a PySpark batch and streaming toolkit for a film catalog.

It lands raw CSV drops as bronze Parquet, flattens the JSON-array columns of
the movie and credits feeds into typed silver tables without losing a parent
row, fills declared keys with sentinels, publishes full or incremental
refreshes, and answers analyst questions (box office by actor, genre, date,
company; crew collaboration; careers; data quality) with DataFrame and SQL
operations that Catalyst plans and Spark distributes.

Subpackages:

* ``functions`` - column expressions: casts, strict dates, JSON parsing.
* ``operators`` - DataFrame-to-DataFrame building blocks: projection and null
  fill, outer unnest, newest-version selection, graph iterations, sketches.
* ``sources`` - bronze schemas and scans, CSV landing, table sinks.
* ``plans`` - the silver tables, jobs and analytic queries.
* ``streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
