"""Entry points for the lender's reports and pipelines.

Every public function in these modules takes a SparkSession and the directory containing the input tables, and
returns a DataFrame. Pipelines that write output use a new directory under `spark.checkpoint.dir`; to set the
output paths, call `creditloom.jobs` and `creditloom.streaming`, or use the CLI.
"""
