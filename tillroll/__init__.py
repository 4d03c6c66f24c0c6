"""tillroll: retail purchase analytics on Spark.

Reads a shop's transaction, customer and product exports, cleans and types
them, and answers purchase questions (sequences, baskets, spend, rankings,
data quality, cohorts, streaming alerts) as Spark DataFrame plans.

Layout:

- ``sources``   readers, typed schemas and the sales-table loader
- ``sinks``     the generic table writer (formats, save modes, partitions, buckets)
- ``functions`` column expressions (price parsing, array tests, calendar helpers)
- ``operators`` reusable DataFrame operators (next-in-sequence, item sets, ranking, joins)
- ``plans``     the purchase analyses, each a function of DataFrames
- ``streaming`` Structured Streaming jobs over an arriving transaction feed
- ``jobs``      one runnable job per analysis over a folder of stored tables
"""

__version__ = "0.1.0"
