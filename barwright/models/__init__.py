"""Next-bar direction classifiers: feature preparation, training, persistence and evaluation."""
