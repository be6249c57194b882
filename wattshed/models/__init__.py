"""Distributed training and scoring of load-shape models."""
