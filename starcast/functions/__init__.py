"""Column expressions. All are made of built-in functions, so rows never leave the JVM."""
