"""Models trained on the catalog, the product store and the request log."""
