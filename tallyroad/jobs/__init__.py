"""Batch jobs that keep stored tables up to date. Each can be interrupted at any point and safely rerun."""
