"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

Each job ingests unprocessed files and returns its table. Rerunning with the same ``output_dir``
resumes the job. There is no watermark because rows can arrive months late and must still be included.
Unbounded state is kept in partitioned tables instead of Spark's state store, and each
micro-batch rewrites only the affected partitions.
"""
