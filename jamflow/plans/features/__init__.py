"""Feature engineering and exploratory analysis for the jam duration model."""
