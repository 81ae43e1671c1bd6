"""Column expressions shared by the reports, features and models. All of them run in the JVM."""
