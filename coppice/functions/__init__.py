"""Column expressions for numbers, timestamps, sampling, and CSV and JSON parsing. All run natively in the JVM."""
