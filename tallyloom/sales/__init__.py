"""Sales data: deals, line items and customer accounts."""
