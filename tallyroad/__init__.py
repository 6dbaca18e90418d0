"""Spark jobs for a retailer's back office: road addresses, staff discounts and the order ledger."""

__version__ = "0.1.0"
