"""Column expressions: normal forms of hashes and addresses, exact amounts, word decoding."""
