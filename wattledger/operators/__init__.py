"""DataFrame transformations. Each handles any number of runs in one Spark plan."""
