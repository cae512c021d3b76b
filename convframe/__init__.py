"""convframe: image classification on Spark DataFrames.

The package prepares labelled image tables, trains a small convolutional
network across Spark partitions, stores the model as Parquet tables, scores
image tables in batch with broadcast weights and measures loss and accuracy
with joins and aggregates.

Sub-packages:

* ``sources``   - declared-schema readers and writers for every table.
* ``functions`` - column expressions (validation, tensor layout, decoding).
* ``operators`` - reusable DataFrame operators (network layers, batching,
  training, similarity search).
* ``plans``     - the named jobs a data team runs, one function per job,
  each taking ``(spark, data_dir)`` and returning a DataFrame.
* ``streaming`` - Structured Streaming versions of the ingest, scoring and
  monitoring jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
