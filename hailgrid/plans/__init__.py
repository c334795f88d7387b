"""Ready-made queries. Each takes a session and the folder that holds the input tables.

A module's `_sql` sibling states the same results in plain DuckDB SQL, which the tests compare
with. Queries that store something do so in a scratch folder; call the job classes and functions
that they use to choose a lasting one.
"""
