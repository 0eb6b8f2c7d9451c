"""tideload: metadata-driven table loading on Spark.

Extract rows with parameterised SQL, over JDBC or from CSV / JSON / text files
(UTF-8 and the Korean legacy charsets), rename, cast and check them, stage them,
and apply them to a target table with one of six load modes (insert,
truncate-insert, delete-insert, upsert, update, delete) or export them to files.
Loads run once, over daily or incremental time windows, or as a stream, and each
records how many rows it extracted, staged, inserted, updated and deleted.

Subpackages:

* ``sources``   - readers: SQL extract, JDBC, delimited / JSON / text files
* ``sinks``     - staging and target commits, file exports, JDBC writes
* ``operators`` - load modes, key checks, column mapping and casting, row edits
* ``functions`` - column expressions: token binding, calendars, coercions
* ``plans``     - end-to-end jobs and reports over the control tables
* ``streaming`` - Structured Streaming ingest and change-feed upserts
"""

__version__ = "0.1.0"
