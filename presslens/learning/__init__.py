"""Models trained on the corpus: classification, clustering, forecasting, topics and related terms."""
