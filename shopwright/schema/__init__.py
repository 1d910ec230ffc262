"""Schemas and constraints for the shop's legacy and normalized models."""
