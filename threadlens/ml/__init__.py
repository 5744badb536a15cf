"""Score prediction: feature encoding, cross-validation, boosted trees and hyperparameter tuning."""
