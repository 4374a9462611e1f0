"""maillake: a Spark-native mail attachment lake.

Turns archives and streams of captured mailbox messages into a date-partitioned lake of
attachments. Every job is a function from DataFrames (or a folder of archive tables) to a
DataFrame, so Catalyst plans the whole pipeline and the work is spread over executors:

* ``sources``    declared-schema readers of the archive tables, manifest and file I/O
* ``functions``  column expressions: MIME walk, header decoding, names, keys, local time
* ``operators``  table-level jobs: selection, naming, ledger, resolve, labels, reports
* ``plans``      whole runs: dry-run plans, retry-safe exports, readiness, run history
* ``streaming``  Structured Streaming versions of ingest, ledger, export and resolve
* ``jobs``       ready-to-run jobs over a folder of archive tables
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
