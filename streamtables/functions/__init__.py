"""Column-expression helpers: time parsing and formatting, text handling."""
