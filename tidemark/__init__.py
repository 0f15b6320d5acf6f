"""tidemark: change-data-capture analytics on Spark.

Decode database change logs (Debezium-style JSON envelopes read from a
topic), turn them into changelogs and current snapshots, enrich them from
dimension tables, and keep query results current in primary-keyed tables
with checkpointed recovery.

Subpackages:

* ``sources``   declared-schema readers for topic logs and keyed tables
* ``functions`` column expressions: envelope decoding, text and score parsing
* ``operators`` DataFrame -> DataFrame building blocks (changelog, snapshot,
                enrichment, maintained aggregates, skew-safe windows)
* ``sinks``     keyed, hash-bucketed result tables; quarantine; publishing
* ``streaming`` Structured Streaming jobs built on ``foreachBatch``
* ``plans``     ready-made queries over the questionnaire tables, each a
                function of ``(spark, table_dir)``
"""

__version__ = "0.1.0"
