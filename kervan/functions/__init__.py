"""Column functions: JSON inspection, coercions and time formats (all JVM-side)."""
