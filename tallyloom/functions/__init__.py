"""Column expressions shared by all subject areas. All of them run inside the JVM."""
