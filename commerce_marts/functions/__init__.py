"""Column expressions: labels, exact money and ratio arithmetic, calendar parts."""
