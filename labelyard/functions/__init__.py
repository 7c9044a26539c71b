"""Column expressions. All run in the JVM except Unicode normalization of class names."""
