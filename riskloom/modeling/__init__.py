"""Boosted-tree models: inputs, folds, distributed training, cross-validation, tuning, persistence and scoring."""
