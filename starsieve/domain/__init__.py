"""Declarative definitions of the catalogues and their features."""
