"""Query entry points. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write tables also accept ``warehouse_dir``, which defaults to a new warehouse in the
session's shared checkpoint directory. Queries that read the history accept its location as
``history``: a path or catalog name, parsed by ``Place.of``. It defaults to the warehouse's history
table if one exists, and otherwise to the input table.

Queries with an exactly specified result have a reference implementation in plain DuckDB SQL, in a
``.sql`` file of the same name next to the function; see ``definitions``.
"""
