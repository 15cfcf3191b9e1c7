"""The random forest mortality model, its validation, and simpler baseline models."""
