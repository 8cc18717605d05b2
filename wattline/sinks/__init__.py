"""Writers: versioned tables, the idempotent feed archive and the push sink."""
