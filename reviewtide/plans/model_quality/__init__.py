"""Model evaluation, drift monitoring and comparison with alternative models."""
