"""Baseball statistics refresh and pitch analytics on Apache Spark.

The package turns raw season boards and pitch-by-pitch events into validated,
warehouse-ready tables and derived reports. Everything runs as Spark
DataFrame jobs; Python only describes the plans.

Subpackages:

- ``functions``: column expressions (ID parsing, team codes, game state,
  name sanitizing, type normalization).
- ``operators``: DataFrame-to-DataFrame building blocks (pitch cleaning and
  deduplication, ID crosswalk, schema-drift union, quality checks).
- ``sources``: reading landed tables, CSV staging, warehouse writes and
  sliced ingestion from remote providers.
- ``plans``: the table refresh jobs and the analytics built on them.
- ``streaming``: incremental pitch ingestion with Structured Streaming.
"""

__version__ = "0.1.0"
