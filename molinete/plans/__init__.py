"""Named reports built from a directory of input tables.

Each report is a function of (spark, data_dir) that combines sources, operators and jobs and returns
a DataFrame. Reports that write tables use a new warehouse in the session's shared directory.
"""
