"""Column expressions: cleaning, tokenizing, parsing, JSON and scores."""
