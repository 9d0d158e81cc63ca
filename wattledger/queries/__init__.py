"""Built-in queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write tables run their job against a new warehouse in the shared checkpoint directory and return the
stored result. To keep the tables, call the job in ``wattledger.plans`` with your own output location.
"""
