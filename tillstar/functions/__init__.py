"""Column expressions for cleaning and casting values. All run natively in the JVM."""
