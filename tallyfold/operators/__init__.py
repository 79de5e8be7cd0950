"""Generic DataFrame transformations that take column names and have no invoice-specific logic."""
