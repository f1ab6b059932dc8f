"""Reading tables and logs, decoding raw logs, block-time lookups and database delivery."""
