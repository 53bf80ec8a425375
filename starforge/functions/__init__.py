"""Column expressions shared by the builds and reports (all JVM built-ins)."""
