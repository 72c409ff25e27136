"""Spark SQL expression builders. They take and return SQL strings and never trigger a Spark job."""
