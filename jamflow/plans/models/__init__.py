"""Train, compare and apply duration models."""
