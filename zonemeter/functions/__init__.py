"""Column expressions. All of them run inside the JVM and none depends on the session's time zone."""
