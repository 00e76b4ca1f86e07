"""Jobs that read a feed folder and answer one question end to end.

Every job takes ``(spark, source_dir)`` and returns a DataFrame; folders
hold one ``<feed>.parquet`` per feed and code list.
"""
