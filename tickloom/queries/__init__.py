"""Built-in queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The data directory contains the tables in `tickloom.schemas.INPUT_TABLES` and is never modified. A
query that runs a write job points it at a scratch folder and returns the job's stored output.

Each module's `<module>_sql` counterpart defines the same results in plain DuckDB SQL, under the
query's name in upper case. This reference SQL is used only by the tests, which compare the two.
"""
