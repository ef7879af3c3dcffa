"""Classifier training: preprocessing, splitting, rebalancing, fitting, evaluation and saving."""
