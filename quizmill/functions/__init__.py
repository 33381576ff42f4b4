"""Column expressions. All of them run in the JVM; none is a Python UDF."""
