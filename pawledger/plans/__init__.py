"""End-to-end queries. Each public ``(spark, source_dir)`` function reads the
landing tables of ``source_dir`` and returns its result as a DataFrame; the
DataFrame-level functions next to them do the work and can be reused on any
input with the same columns."""
