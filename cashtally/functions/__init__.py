"""Column expressions for money, timestamps, identifiers and ordering. All run inside the JVM."""
