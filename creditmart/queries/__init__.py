"""Ready-made runs of the jobs and reports, each a function of a session and a folder of Parquet exports.

They use the standard range of months and label definition, and keep what they store in scratch space.
Beside each module, a ``*_sql`` module states the same results as DuckDB SQL over the exports.
"""
