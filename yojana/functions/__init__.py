"""Column expressions: text assembly, vector parsing and scoring, money amounts, and encoders."""
