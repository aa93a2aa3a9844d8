"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its main result.

Jobs that write output also take ``output_dir``, which defaults to a new subdirectory of the shared directory.
"""
