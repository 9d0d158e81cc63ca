"""Read input tables and files, and write results, on any file system that Spark supports."""
