"""Predefined queries over a data directory.

Every public function of the modules in `catalog.QUERY_MODULES` takes a SparkSession and the
directory containing the input tables (see `sources.tables`), and returns a DataFrame. Queries that
run a write job use the scratch directory and return the job's output.
"""
