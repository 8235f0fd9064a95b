"""Ranking, recommendation, segmentation and forecasting models trained on listening history."""
