"""snapfold: keyed market-snapshot ingestion, cleaning and enrichment on Spark.

The package is organised the way the data moves:

* ``snapfold.sources``   - scans of landed API pages, the stored table and
  the six lookup-file formats (JSON, CSV, XML, pipe text, XLSX, HTML);
* ``snapfold.functions`` - column expressions (missing values, rounding,
  timestamp parsing, label formatting);
* ``snapfold.operators`` - DataFrame -> DataFrame operators (upsert, dedupe,
  impute, tier, join, score, profile, reconcile, audit);
* ``snapfold.plans``     - the jobs that compose the operators and write
  their results (ingest, clean, enrich, daily refresh);
* ``snapfold.streaming`` - the incremental (Structured Streaming) ingest.

Every operator takes and returns DataFrames and is lazy; only the jobs in
``snapfold.plans`` and ``snapfold.streaming`` write.
"""

__version__ = "0.1.0"
