"""Column expressions used across the warehouse; all run inside the JVM."""
