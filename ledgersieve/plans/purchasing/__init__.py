"""Jobs and reports on vendors, purchase orders, receipts and invoices."""
