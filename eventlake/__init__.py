"""Load shop activity-log CSV files into a day-partitioned Parquet table with a ledger of finished files.

Main entry points:

* ``eventlake.plans.ingest``: ``ingest``, ``reload_files``, ``rebuild``, ``publish``, ``read_day``;
* ``eventlake.streaming.file_stream``: ``start_stream_ingest``;
* ``eventlake.operators``: file selection, curation, ledger and reports as DataFrame functions;
* ``eventlake.functions``: the event-time and typing Column expressions.
"""
