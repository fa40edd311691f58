"""Writers: keyed upsert tables and append-only archives."""
