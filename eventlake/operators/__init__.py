"""DataFrame operators: file selection and header checks, curation, the ledger and reports."""
