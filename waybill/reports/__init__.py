"""DataFrame transformations that build result tables for dashboards and audits."""
