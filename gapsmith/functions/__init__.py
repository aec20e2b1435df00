"""Column expressions. All use built-in Spark functions and run on the JVM."""
