"""Structured Streaming jobs that update tables incrementally as files arrive in the source folders.

Each job processes the files added since its last run, ``files_per_batch`` per micro-batch, and returns its
output table. Checkpoints and state are stored under ``target``, so a job can be scheduled as often as needed
and stopped at any point. Lookup tables are treated as static: to apply a change in one to rows that were
already processed, rerun with a new ``target``.

Corrections can arrive years late, so no job uses a watermark and late data is never dropped. Aggregation and
pair deduplication use Spark's state store, which ``build_session`` configures to use RocksDB. Audit events and
join state are persisted in tables. Hot keys are detected again on every run or batch.

The streaming source may be a folder, a catalog table or a streaming DataFrame. Batch DataFrames are rejected.
"""
