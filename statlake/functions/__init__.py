"""Column expressions that use only built-in Spark functions and run in the JVM."""
