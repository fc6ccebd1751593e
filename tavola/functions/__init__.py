"""Column expressions for the feeds' dirty text, id lists and calendars.

All are compositions of built-in Spark functions, so they stay inside the JVM
and whole-stage code generation; none is a Python UDF.
"""
