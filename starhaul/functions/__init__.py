"""Column expressions shared by the jobs. They use only built-in functions, so rows stay in the JVM."""
