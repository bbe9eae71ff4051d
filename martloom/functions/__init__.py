"""Column expressions. All use only built-in Spark functions and are safe under ANSI mode.

Building each expression node requires a JVM call, which adds up to seconds over a full refresh.
Expressions are immutable and not bound to a DataFrame, so large static ones are built once and
cached.
"""
