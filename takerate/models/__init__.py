"""Models trained on settlement lines and listings."""
