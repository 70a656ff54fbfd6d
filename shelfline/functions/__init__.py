"""Column expressions for HTML selection, field parsing and validation. All run in the JVM."""
