"""Writers: compacted days, per-ticker reports, keyed index snapshots, topics, array files."""
