"""Jobs and reports.

Entry points are named after their output and take a SparkSession and a directory of input tables.
Report-specific logic lives in verb-named functions that accept DataFrames from any source.
"""
