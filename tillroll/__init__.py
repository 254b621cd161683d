"""tillroll: a Spark-native medallion pipeline for retail invoice lines.

Raw invoice-line CSV files land in a folder; ``tillroll`` loads them into a
bronze layer with lineage, cleans and deduplicates them into a partitioned
silver layer, and publishes gold tables (sales by country, product rankings,
customer RFM segments and daily trends).  Every step is a plain
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst can push filters, prune columns and plan the shuffles.

Sub-packages:

* ``functions`` - column-level helpers (names, money, calendar labels).
* ``operators`` - DataFrame operators (cleaning, quality, marts, RFM, reports).
* ``sources``   - CSV readers, table writers with a schema guard, listings,
                  the copy path and SQL/catalog registration.
* ``plans``     - composite jobs (bronze, silver, gold, full refresh),
                  maintenance and the incremental silver merge.
* ``streaming`` - file-arrival ingestion with Structured Streaming.
"""

__version__ = "0.1.0"
