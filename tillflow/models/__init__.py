"""Models trained on warehouse data: bounce and payment propensity, recommendations and segments."""
