"""Column expressions for timestamps, money and strict parsing. All of them run inside the JVM."""
