"""Column expressions. They run inside the JVM and never shuffle."""
