"""Complete jobs over a folder of tables.

Each public job takes ``(spark, folder)`` where ``folder`` holds the input
tables as ``<name>.parquet``, and returns a DataFrame.  Jobs that write
output put it in a fresh folder under the session's checkpoint folder.
"""
