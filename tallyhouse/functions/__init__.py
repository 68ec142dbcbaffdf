"""Column expressions: strict casts, time and money arithmetic, and business rules."""
