"""Models for rating prediction, sentiment, recommendations, segmentation and forecasting."""
