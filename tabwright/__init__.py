"""Profile tables, prepare features and build binary classifiers on Apache Spark."""
