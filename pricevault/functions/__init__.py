"""Column expressions: text parsing, calendar arithmetic and page markup.

Every function here maps Columns to a Column built from built-in Spark
expressions, so parsing stays inside whole-stage code generation and runs
wherever the rows are; nothing is evaluated in Python per row.
"""
