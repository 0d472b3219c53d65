"""Reports, implemented as DataFrame transformations.

Every report has a ``query_<name>(spark, data_dir)`` entry point that runs it on a directory of
input tables. The matching ``*_sql`` modules hold the DuckDB SQL reference implementations that the
tests compare results against.
"""
