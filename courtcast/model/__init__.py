"""Score model: MLlib feature encoding, a seeded split, random forests per
target, holdout error and scoring. Nothing here collects training data to
the driver; only the fitted model's small metadata (code labels) is read."""
