"""Web archives in the WARC format (ISO 28500)."""
