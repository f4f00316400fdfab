"""Row-level business rules implemented as native column expressions."""
