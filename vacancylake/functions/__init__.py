"""Column expressions that use only Spark built-ins, so all row processing stays in the JVM."""
