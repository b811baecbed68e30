"""Built-in analyses, each taking a SparkSession and a directory of Parquet tables.

Every module has a ``*_sql`` counterpart that computes the same results in plain DuckDB SQL, with
inequality joins and no indexing. The tests validate the Spark plans against these reference queries.
"""
