"""Dataset definitions for both sites and the batch jobs that extract and load them."""
