"""reelstats: rating analytics on Spark.

Lazy ``DataFrame -> DataFrame`` jobs over a movie catalogue and a ratings
history: cleaning raw deliveries into a Parquet lake, per-movie statistics,
per-user top lists, release-year and calendar reports, data-quality checks,
profiling, sketches, rating models and streaming maintenance of the same
results as new files arrive.
"""

__version__ = "0.1.0"
