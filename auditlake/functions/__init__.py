"""Column expressions: time parsing and text normalisation."""
