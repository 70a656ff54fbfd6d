"""Entry points for every job and report: `query(spark, data_dir)` returns a DataFrame.

`data_dir` is an archive directory. Queries that write tables use a new warehouse in the checkpoint
directory, so they never modify their input. To persist a warehouse across runs, call the underlying
jobs in `shelfline.plans` and `shelfline.streaming` directly.
"""
