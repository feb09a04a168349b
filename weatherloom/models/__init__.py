"""Reports that fit a model to the readings."""
