"""Machine learning jobs: prediction, segmentation, recommendation and forecasting."""
