"""The store's six tables and the load, seed and purge operations that modify them."""
