"""Reading logs and tables, decoding payloads, and writing results."""
