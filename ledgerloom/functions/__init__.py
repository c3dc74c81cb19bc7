"""Column-level cleaning and parsing expressions (all JVM-side)."""
