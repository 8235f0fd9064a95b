"""Column expressions for times, numbers, text and JSON. All of them run inside the JVM."""
