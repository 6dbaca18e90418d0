"""DataFrame transformations.

Top-level modules provide generic operators that keep partitions balanced under heavy key skew.
Subpackages contain the business logic.
"""
