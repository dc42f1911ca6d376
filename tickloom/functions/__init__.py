"""Column expressions for numbers, UTC times and JSON. All of them run in the JVM."""
