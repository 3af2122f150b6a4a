"""Predefined queries over a folder of raw tables.

Each query takes a Spark session and a folder containing one ``<table>.parquet`` per table, and returns a DataFrame.

Queries that write tables, exports or models also take an ``output`` folder and delete their intermediate tables once
the writes complete. If ``output`` is omitted, they use a new folder under ``spark.checkpoint.dir`` and log its path.
Other queries may return a DataFrame backed by intermediate tables; run the query and consume its result within
:func:`~doorstep.sources.workspace.scratch_scope` to clean them up.

Most queries are tested against a reference SQL definition in ``sql/``.
"""
