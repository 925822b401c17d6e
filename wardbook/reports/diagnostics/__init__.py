"""Imaging, laboratory and order fulfillment reports."""
