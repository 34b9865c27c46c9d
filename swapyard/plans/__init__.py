"""Jobs: each loads the tables under one folder and returns its result as a DataFrame.

Every job takes ``(spark, base)``, ``base`` being a folder holding one ``<table>.parquet``
per table; write and stream jobs also write their new tables under the session's shared
checkpoint folder.
"""
