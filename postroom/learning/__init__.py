"""Models trained on stored emails and on logged responses from a hosted model."""
