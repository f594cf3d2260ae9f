"""Column expressions built only from Spark built-in functions, so they run in generated JVM code."""
