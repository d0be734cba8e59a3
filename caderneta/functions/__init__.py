"""Column expressions: text, numbers, dates, JSON and HTML, all evaluated inside the JVM."""
