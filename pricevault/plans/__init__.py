"""Query plans: each function takes (spark, tables_dir, parameters...) and
returns a lazy DataFrame over the warehouse's input tables.

Parameters left as None are derived from the data, so a plan can run as a
report over whatever the tables hold; see defaults.  Where the result of a
plan can be stated in SQL, the statement sits beside it as a *_SQL constant,
written for DuckDB over the same tables, as an independent statement of what
the plan returns.
"""
