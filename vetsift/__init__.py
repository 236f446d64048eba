"""vetsift: captured animal-hospital directory pages to clean tables, as Spark jobs.

Start from ``vetsift.plans.jobs`` (one function per query, each taking a SparkSession and a folder
of tables) or ``vetsift.plans.batch.run_batch`` (the whole batch job with its outputs written).
"""
