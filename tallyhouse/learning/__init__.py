"""ML models trained on warehouse data: delivery, reviews, customer clustering, demand and recommendations."""
