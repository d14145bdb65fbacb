"""The sales model: the star schema, its load job, and related audits and reports."""
