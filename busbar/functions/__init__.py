"""Scalar SQL expression builders.

Each function takes and returns Spark SQL expression strings, so calls can be nested and used in
`selectExpr`, `where` or a SQL statement. All expressions are evaluated in the JVM.
"""
