"""Traffic analytics derived from jam sightings and lifetimes."""
