"""Structured Streaming jobs that incrementally update tables as rows and files arrive.

Each job stores its table and checkpoint at `target`, processes all available data and stops; the
next run resumes from the checkpoint. With `inbox`, it watches `<inbox>/<raw table>` for new Parquet
files. Otherwise it backfills from the raw tables in `data_dir` in `waves` batches, ordered by load
time, processing each load once.

To run a stream continuously, pass the job's underlying writer to `feed.start`.
"""
