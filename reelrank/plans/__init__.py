"""End-to-end jobs: each reads the raw tables below a folder and returns one result table.

Every job takes ``(spark, root)`` where ``root`` holds one ``<table>.parquet``
per raw table.  The jobs only wire readers to operators; all the logic lives in
``reelrank.operators``, ``reelrank.sources`` and ``reelrank.streaming``.
Reference SQL for the jobs whose result can be stated exactly sits in
``reelrank/plans/sql/<job>.sql`` and runs on DuckDB over the same tables.
"""
