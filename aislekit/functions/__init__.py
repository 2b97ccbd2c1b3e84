"""Column expressions shared across jobs (rounding, dates, barcodes, text, JSON)."""
