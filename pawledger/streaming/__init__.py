"""Structured Streaming versions of the landing jobs.

Every job reads a landing folder as a file stream, keeps its progress and
state in a checkpoint folder, and writes each micro-batch with
``foreachBatch`` into its own ``batch=<id>`` folder, overwriting it if the
batch is replayed after a failure. Sinks are therefore exactly-once: a
restart neither loses nor repeats rows. Jobs whose results change per key
(latest state, running counts) log each batch's upserts and resolve the
current table when it is read (:func:`pawledger.streaming.sinks.resolve`),
and can compact the log into a snapshot.
"""
