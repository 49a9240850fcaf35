"""End-to-end jobs over a folder of input tables.

Every job takes ``(spark, data_dir)`` (plus optional settings), reads the tables
it needs from ``data_dir`` and returns a DataFrame.  Jobs that write tables
write them under a fresh run folder (``sparsefeat.config.run_dir``) unless an
output folder is given, and return what they wrote, read back.
"""
