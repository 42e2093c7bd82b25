"""Batch inference with caller-supplied models, plus offline stub models."""
