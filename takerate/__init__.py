"""Marketplace commission (take rate) reports built from a seller's settlement lines."""

__version__ = "0.1.0"
