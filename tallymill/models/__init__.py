"""Models for customer segmentation, recommendation, forecasting and topic extraction."""
