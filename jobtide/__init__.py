"""jobtide: a Spark-native analytics engine for job-posting data.

Layers:

* ``sources``: stored listing pages, landed JSON envelopes, bronze, silver
  and gold storage, and JDBC export;
* ``functions``: Column rules (title, employer and location normalization,
  skill tagging, keys, times);
* ``operators``: DataFrame -> DataFrame steps (silver, gold, serving
  lookups, quality checks);
* ``plans``: end-to-end batch jobs (ingest, backfill, build, export, daily run);
* ``streaming``: continuous ingest and silver upserts.
"""

__version__ = "0.1.0"
