"""Writers: text lines, versioned upsert tables and append-only audit tables."""
