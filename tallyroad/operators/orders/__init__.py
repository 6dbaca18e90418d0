"""Orders, their discounts and claims, and the ledger that is built from them."""
