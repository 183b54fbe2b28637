"""Column expressions for cleaning text, numbers, money and timestamps. All run in the JVM."""
