"""The bank ledger: staging models, star schema, analyses, checks and end-to-end jobs."""
