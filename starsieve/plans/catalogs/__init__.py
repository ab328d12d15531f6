"""Jobs that ingest, sanitize, normalize and unify the three archive catalogues."""
