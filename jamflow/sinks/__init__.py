"""Writers for plain output directories and commit-based tables."""
