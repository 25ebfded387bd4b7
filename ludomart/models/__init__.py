"""Machine learning models on warehouse data, with distributed training and inference."""
