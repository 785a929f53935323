"""Column expressions: parsing, pricing, classification and measures. All of them run inside the JVM."""
