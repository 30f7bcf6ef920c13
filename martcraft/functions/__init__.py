"""Column-expression helpers built only from Spark SQL built-ins (JVM side)."""
