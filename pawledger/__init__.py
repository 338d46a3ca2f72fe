"""pawledger: Spark DataFrame operators and jobs for abandoned-animal notice records.

The library turns landed notice data (paged JSON replies, CSV files, raw
records and state-change events) into cleaned notice rows, classifies them,
and publishes outcome statistics as Parquet tables that Spark SQL can query.

Modules:

* ``pawledger.functions``  -- Column-level parsing, matching and rounding helpers.
* ``pawledger.operators``  -- DataFrame -> DataFrame building blocks (cleaning,
  classification, measures, deduplication, sketches, sampling, clustering).
* ``pawledger.sources``    -- readers and writers: tables, paged replies, CSV, catalog.
* ``pawledger.plans``      -- end-to-end queries as ``(spark, source_dir) -> DataFrame``.
* ``pawledger.streaming``  -- Structured Streaming versions of the landing jobs.
"""

__version__ = "0.1.0"
