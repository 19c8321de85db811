"""threadlens: Spark-native monitoring of online discussions.

The library decodes comment and post message streams, cleans their text,
scores tone with a lexicon table, keeps per-community running means, routes
negative and toxic content to alert topics and periodic digests, serves the
resulting time series, and prepares labelled corpora to train and evaluate the
text classifiers it uses.  Every operator is a DataFrame transformation, so
the same code serves batch tables and Structured Streaming micro-batches.

Layout:

* ``functions``  Column -> Column helpers (cleaning, times, ids, labels).
* ``sources``    readers and writers: tables, message topics, exports.
* ``operators``  DataFrame -> DataFrame building blocks (decode, scoring,
  enrichment, aggregation, sampling, encoding, models).
* ``plans``      named queries taking ``(spark, tables_dir)``.
* ``streaming``  long-running jobs built from the same operators.
"""

__all__ = ["config", "functions", "operators", "plans", "sources", "streaming"]
