"""Embedding and chat inference with user-supplied models in Spark tasks, plus offline stubs."""
