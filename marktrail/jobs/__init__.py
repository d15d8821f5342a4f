"""Ready-to-run jobs over a folder of monitoring tables.

Each job takes a Spark session and the folder holding ``<table>.parquet``
files and returns a DataFrame.  Jobs that write (exports, quarantines,
stored alerts) write below the session's shared work folder and return
what they read back.
"""
