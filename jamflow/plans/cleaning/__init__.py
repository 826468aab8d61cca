"""Jobs that transform raw snapshots into flat tables of complete observations."""
