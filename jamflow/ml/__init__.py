"""Traffic jam duration prediction: features, neural networks, training and scoring."""
