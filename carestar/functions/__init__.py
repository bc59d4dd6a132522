"""Column expressions: exact means and shares, age bands, calendar parts, text normalisation."""
