"""clickcredit: click-to-checkout attribution jobs on Apache Spark.

The package turns a shop's click and checkout event streams into keyed result
tables: deduplicated clicks and checkouts, checkouts credited to the earliest
click on the same product shortly before them, and monitoring reports about the
streams and the jobs that process them.  Every job is a plain
``DataFrame -> DataFrame`` composition of built-in Spark operators, usable in
batch (backfills) and, where it makes sense, in Structured Streaming.

Sub-packages:

* ``sources``   reading landed tables, dimension scans, decoding wire messages
* ``functions`` column-level helpers (time arithmetic, row ranking, sized joins)
* ``operators`` the relational building blocks (attribution, dedup, quality...)
* ``sinks``     keyed upserts and append-only archives
* ``streaming`` the Structured Streaming jobs and their runner
* ``plans``     named end-to-end jobs that read a folder of tables
"""

__version__ = "0.1.0"
