"""Column expressions used by the operators. All of them are built-in Spark
expressions, so they stay inside the JVM and whole-stage code generation."""
