"""Declarative data model: source exports, star schema tables and report views."""
