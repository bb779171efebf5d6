"""quiver: vector-collection analytics on Spark DataFrames.

A collection is a typed table of rows that carry dense, binary and sparse
vectors, stored as an append-only insert log plus a delete log (both Parquet,
split by partition and segment).  Every operator here takes DataFrames and
returns a lazy DataFrame, so Catalyst plans the scans, shuffles and joins and
the same code runs on a laptop or a large cluster.

Sub-packages:

* ``functions`` - Column expressions: vector metrics, codecs, JSON fields.
* ``sources``   - readers for collections, logs, landed JSON lines.
* ``sinks``     - collection creation, appends, CSV and Parquet exports.
* ``operators`` - snapshots, audits, diffs, profiles, search, ML, sketches.
* ``streaming`` - Structured Streaming jobs over the logs and landing folders.
* ``plans``     - ready-made jobs over a folder of collection tables.
"""

__version__ = "0.1.0"
