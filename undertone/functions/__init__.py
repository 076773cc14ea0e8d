"""Column expressions. Nothing here runs a job, shuffles data or leaves the JVM."""
