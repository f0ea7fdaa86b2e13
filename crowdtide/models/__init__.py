"""Text scorers and trend classifiers, including training and persistence."""
