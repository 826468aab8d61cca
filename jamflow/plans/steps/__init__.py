"""Individual pipeline steps, each run in isolation on a full table to inspect its output."""
