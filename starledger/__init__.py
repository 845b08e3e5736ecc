"""starledger: a PySpark library that turns raw delimited ledger files into a tested star schema.

Layers:

* ``sources``   -- reading raw text files and lookups, writing and reading layer tables.
* ``functions`` -- column expressions for cleansing, typing, keys, measures and calendars.
* ``operators`` -- DataFrame -> DataFrame building blocks: joins, aggregates, running totals,
  data-quality tests, profiles and upserts.
* ``plans``     -- the bank ledger models (staging, dimensions, fact), analyses, checks and the
  gated end-to-end build.
* ``streaming`` -- Structured Streaming variants of the fact load and the yearly flow.
"""

__version__ = "0.1.0"
