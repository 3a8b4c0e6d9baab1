"""Column expressions. Each takes and returns Spark columns and performs no I/O."""
