"""Built-in queries over a folder of tables, each a function of ``(spark, data_dir)``.

Queries that run a whole job write its output to a new scratch folder and return what they read back. Each
module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL; the tests compare their results.
"""
