"""Batch jobs.

Each job takes a SparkSession and a directory of input tables (see `faultmart.sources.inputs`) and
returns a DataFrame. Jobs that publish tables also take a storage `root`, which defaults to a
temporary directory that exists for the lifetime of the application.
"""
