"""tidewire: ingest, enrich, store and maintain news articles with Spark.

Every operator is a function from DataFrame to DataFrame built on the
DataFrame and Structured Streaming APIs, so batch jobs and micro-batches
share one code path.  The caller owns the SparkSession.
"""

__version__ = "0.1.0"
