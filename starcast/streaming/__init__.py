"""Resumable streaming jobs that process incoming ratings."""
