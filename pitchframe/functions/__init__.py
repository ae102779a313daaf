"""Column expressions that use only Spark built-ins, so evaluation stays in the JVM."""
