"""Sentiment model storage, scoring, training and evaluation."""
