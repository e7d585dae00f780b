"""Sales analytics for a bicycle retailer, built on Spark DataFrames.

The library lands raw delimited files, types them into Silver Parquet tables,
builds a Gold star schema (one sales-and-returns fact and product, customer,
territory and calendar dimensions) and answers business questions over it.

Subpackages:

* ``functions`` - shared column expressions (date parsing, revenue, names).
* ``sources``   - table readers, manifest handling, landing and Parquet sinks.
* ``operators`` - reusable distributed building blocks (numbering, ranking,
  latest-row merges, sketches, clustering).
* ``plans``     - the queries themselves, one function per query.
* ``streaming`` - Structured Streaming jobs over landed sales files.
"""

__version__ = "0.1.0"
