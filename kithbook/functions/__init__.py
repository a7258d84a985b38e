"""Column expressions for money, text, time and message payloads. All run natively in the JVM."""
