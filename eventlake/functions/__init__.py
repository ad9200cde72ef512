"""Column expressions the operators are built from; all run inside the JVM."""
