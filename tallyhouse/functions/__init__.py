"""Column expressions for prices, text, file names, JSON requests and scalar values."""
