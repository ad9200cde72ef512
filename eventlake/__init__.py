"""eventlake: Spark-native user-event pipelines and text preparation.

The package turns a user-registration service's data work into DataFrame and
Structured Streaming jobs:

* ``operators``  - DataFrame -> DataFrame building blocks (decode, encode,
  sign-up rules, topic audits, corpus normalization).
* ``functions``  - Column expressions the operators are made of (Avro binary
  codec, JSON request checks, tokenizer pattern, ISO time text, UTF-8 text).
* ``sources``    - table, registry and envelope readers and writers.
* ``streaming``  - long-running jobs: lake ingestion, debug taps, fan-out,
  consumer, streaming sign-up load.
* ``plans``      - ready-made jobs over a folder of Parquet tables, each a
  function of ``(spark, data_dir)`` returning a DataFrame.

Nothing connects or loads at import time, and no operator collects table data
to the driver; only the schema registry (a handful of schema versions) is read
on the driver, once per job, as a schema registry client would.
"""

__version__ = "0.1.0"
