"""Column expressions shared by operators: tokenizing, time parsing, split hashing, cosine."""
