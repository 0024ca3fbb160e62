"""Column expressions that run in the JVM and propagate nulls unless documented otherwise."""
