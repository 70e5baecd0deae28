"""Preparing text for language-model training: one module per operator, and their queries in ``queries``."""
