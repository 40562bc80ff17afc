"""feedtally: hourly executive summaries from message-topic feeds, on Spark.

The library turns captured or live topic feeds (US and EU sales, web clicks,
tweets, store master data) into an hourly summary of sales, landing-page hits,
tweets and positive tweets.  Every operator is a DataFrame-to-DataFrame
function built from Spark SQL expressions, so the same code serves batch
tables and Structured Streaming micro-batches.

Layout:

* ``functions`` - column expressions: strict JSON, numbers, hours, keywords.
* ``sources``   - feed tables, topic streams, the stored summary.
* ``operators`` - record parsing, hourly metrics, merges, progress-log and
  topic-health analyses.
* ``streaming`` - summary jobs, sinks and archives for Structured Streaming.
* ``plans``     - named end-to-end queries over a folder of tables.
"""

__version__ = "0.1.0"
