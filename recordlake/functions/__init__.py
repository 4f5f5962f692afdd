"""Column expressions that do not depend on a SparkSession or the current time."""
