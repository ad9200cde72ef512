"""Ready-made jobs over a folder of ``<table>.parquet`` tables.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame; stream
jobs run to the end of their input (``availableNow``) and return what their
sink holds. Work folders go under the session's shared checkpoint folder.
"""
