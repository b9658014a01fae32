"""Column expressions for shop-local time, lenient number parsing, exact ratios, JSON and tokenization."""
