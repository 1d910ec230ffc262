"""Row-level expressions, built as composable Spark SQL strings that are evaluated in the JVM."""
