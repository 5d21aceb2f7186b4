"""murmuration: social-network analytics on Apache Spark.

The package answers questions about a social network kept in three tables
(member profiles, follow relations and a log of page actions), clusters 4-d
points with Lloyd's k-means from caller-supplied centres, reads and writes the
delimited text exports the tables arrive in, and generates repeatable
synthetic stand-ins for all of them.

Layout:

* ``functions``  column expressions shared by every job (trimming, parsing,
  hashing, distances);
* ``sources``    typed table loaders, text-line readers and text sinks;
* ``operators``  DataFrame -> DataFrame building blocks and analytics;
* ``plans``      one entry point per query, taking ``(spark, data_dir)``,
  plus the batch jobs that write results;
* ``streaming``  Structured Streaming versions of the running counters.
"""

__version__ = "0.1.0"
