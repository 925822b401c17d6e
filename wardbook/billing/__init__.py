"""Ingestion of sale orders and invoices, and billing approval status per visit."""
