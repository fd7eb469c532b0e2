"""DataFrame operators: extraction, normalisation, checks, lookups and reports."""
