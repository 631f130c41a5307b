"""Column expressions that use Spark's built-in functions so they benefit from code generation."""
