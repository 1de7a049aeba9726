"""postlens: word, emoji and location analytics on streams of short posts, built on Spark.

The package is organised by what each part does:

* ``functions``  column expressions (tokens, emoji, geohash cells, sampling keys)
* ``sources``    readers for the post feed, line feed and stored count datasets
* ``operators``  DataFrame -> DataFrame transformations (counts, affinity, cells, samples)
* ``plans``      named queries that read tables from a folder and return a DataFrame
* ``streaming``  Structured Streaming jobs that keep the count tables up to date
"""

__version__ = "0.1.0"
