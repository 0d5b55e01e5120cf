"""Read source extracts and write results on any file system supported by Spark."""
