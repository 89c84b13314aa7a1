"""Row-level expressions. All of them are built-in Spark SQL and run inside the JVM."""
