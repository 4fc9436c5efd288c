"""Column expressions for the formulas and predicates shared across operators."""
