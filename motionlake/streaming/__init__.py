"""Restartable streaming jobs. Each stores its checkpoints and tables under one directory."""
