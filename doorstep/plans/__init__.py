"""Job entry points. Each takes a SparkSession and an input directory, and returns its result.

Jobs that publish tables or reports also take ``output_dir``. If it is omitted, output is written
to a scratch directory that exists for the lifetime of the application.
"""
