"""Column expressions composed of Spark built-ins. All run in the JVM and none triggers a shuffle."""
