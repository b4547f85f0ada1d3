"""Column expressions shared by all jobs. They run in the JVM; none is a Python UDF."""
