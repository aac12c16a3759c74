"""Models trained on visit data. Each returns its predictions alongside held-out actuals."""
