"""Normalization and checks of the order-entry shop's unnormalized order forms."""
