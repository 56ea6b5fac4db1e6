"""DataFrame -> DataFrame jobs: extraction, reconciliation, ids, attributes, analytics."""
