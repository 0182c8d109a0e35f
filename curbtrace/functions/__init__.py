"""Column expressions shared by the operators (pure Spark SQL, codegen-friendly)."""
