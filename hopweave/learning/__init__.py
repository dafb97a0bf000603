"""Graph machine learning: link prediction, attribute inference, structural roles and embeddings."""
