"""Column expressions used by the jobs; all evaluate inside the JVM."""
