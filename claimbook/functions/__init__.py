"""Column expressions for the values found in filings: text, amounts, dates, tax IDs and links."""
