"""Machine learning models: tag embeddings, tag classifiers and the veteran predictor."""
