"""Column expressions shared by the operators: exact money arithmetic, strict
time parsing and CSV field splitting. All are built-in Spark expressions, so
they run inside whole-stage code generation."""
