"""Column expressions shared by the operators: tokenizers, statistics, hashing."""
