"""Machine learning models beyond the additive effects model."""
