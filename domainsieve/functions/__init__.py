"""Column expressions shared by the jobs. They take column names and run inside the JVM."""
