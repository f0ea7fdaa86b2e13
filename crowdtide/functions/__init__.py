"""Column expressions. All are native Spark, so they run in the JVM and need no shuffle."""
