"""Lazy query plans that transform raw exports into staging tables, the star schema and report views."""
