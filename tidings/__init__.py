"""tidings: Spark jobs for social-media posts about central-bank policy.

The library turns raw nested post records into flat ``Tweets`` and ``Users``
tables, builds an event calendar from saved decision pages and a speeches
list, checks the written tables, and runs word, activity, user, graph,
label and streaming analyses over them.  Everything is expressed with the
DataFrame API so Catalyst plans it and the work scales with the cluster.

Layout:

* ``tidings.functions`` -- Column expressions (time parsing, tokenising, HTML).
* ``tidings.sources``   -- readers and writers (tables, JSON lines, CSV, text).
* ``tidings.operators`` -- DataFrame -> DataFrame building blocks.
* ``tidings.plans``     -- the jobs a user runs: ``job(spark, root, ...)``.
* ``tidings.streaming`` -- Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
