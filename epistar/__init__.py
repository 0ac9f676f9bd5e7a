"""epistar: public-health feeds to a star schema and analyses, on Spark.

The package turns four raw feeds -- bulletin listings (``boletim``), case reports
(``caso``), the daily case series (``caso_full``) and civil-registry deaths
(``obito_cartorio``) -- into date, location and cause dimensions with case and
death facts, and runs reporting, quality and time-series analyses over them.
Everything is expressed with the DataFrame API so Catalyst can prune columns,
push filters into the scans and plan partial aggregation before each shuffle.

Layout:

* ``functions``  column expressions (strict date parsing, text normalisation)
* ``sources``    readers: raw tables, delimited-folder catalog registration, JDBC
* ``sinks``      writers: safe Parquet replacement, warehouse append / reload
* ``operators``  reusable relational building blocks (daily series, gaps, upserts)
* ``plans``      the table models and analytical queries
* ``jobs``       multi-table jobs: star schema load, snapshots, replication
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
