"""Prediction and segmentation models for campaign planning."""
