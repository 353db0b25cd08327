"""Structured Streaming versions of the incremental jobs.

Every stream writes through a checkpoint, so it can be stopped between any
two micro-batches and restarted without losing or repeating rows:

* request scoring and explaining de-duplicate on ``request_id`` in the
  state store and write to an exactly-once file sink;
* per-subscriber totals and payment state are emitted in update mode and
  written by ``foreachBatch`` as one changelog partition per epoch; a
  re-run epoch overwrites its own partition, and readers take the latest
  row per subscriber.
"""
