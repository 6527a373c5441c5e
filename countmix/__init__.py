"""countmix: how strongly a pitcher's fastball choice depends on the ball-strike count.

The package is a set of lazy ``DataFrame -> DataFrame`` operators on Spark built-ins:

* ``sources``   read the raw pitch log, player list, lookups and raw CSV lines with declared schemas;
* ``operators`` dedup, lookups, state rebuild, cell rates, league weights, scores, ranks, documents
  and chart tables;
* ``functions`` small column expressions shared by the operators;
* ``plans``     whole jobs and one ``(spark, base_dir)`` entry per report, reading the tables under
  ``base_dir``;
* ``streaming`` Structured Streaming ingest and continuously refreshed tallies and rankings.
"""

__version__ = "0.1.0"
