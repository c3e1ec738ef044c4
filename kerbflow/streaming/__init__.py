"""Structured Streaming jobs.

``start_*`` functions take input and output locations and return the running query.
Named queries ``(spark, data_dir)`` replay a stored table through one of these jobs, wait until all
input is processed and return the job's output.
"""
