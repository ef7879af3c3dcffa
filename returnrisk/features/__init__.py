"""Labels, order features, return history, courier metrics and data cleaning."""
