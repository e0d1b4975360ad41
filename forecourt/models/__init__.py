"""Models for text-based condition classification, price prediction and market statistics."""
