"""Employee discount usage: monthly totals, attribution and related reports."""
