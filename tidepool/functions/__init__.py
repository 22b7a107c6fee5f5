"""Column expressions used across the jobs; all run inside the JVM."""
