"""Data quality tests and audits for order files, order lines and warehouse loads."""
