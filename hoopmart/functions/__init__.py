"""Column expressions built entirely from Spark's built-in functions.

Most take and return Spark SQL strings, so the same definition can be used in ``selectExpr``,
``where``, a catalog view or a table's partition expression.
"""
