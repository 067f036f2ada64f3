"""Column expressions for tokens, text fields, timestamps and vectors. All of them run inside the JVM."""
