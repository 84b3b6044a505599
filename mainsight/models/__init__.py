"""Pressure models: training data, fitting, inference, prediction bands and evaluation."""
