"""Jobs that transform raw sources into output tables.

A job takes a Spark session and the raw source directory, and returns its result as a DataFrame. Jobs that
write also take an `output_dir`; if it is omitted, they write to a temporary directory that exists for the
lifetime of the Spark application. Functions that take a `Run` are steps shared between jobs.
"""
